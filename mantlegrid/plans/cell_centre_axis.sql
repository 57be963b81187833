WITH cubes AS (SELECT * FROM earth_models WHERE layout = 'flat_tokens')
SELECT model_id, 'lat' AS dim, i::INTEGER AS idx, 90 - (i + 0.5) * 180.0 / n_lat AS value
FROM cubes, range(0, n_lat) t(i)
UNION ALL
SELECT model_id, 'lon', i::INTEGER, -180 + (i + 0.5) * 360.0 / n_lon
FROM cubes, range(0, n_lon) t(i)
UNION ALL
SELECT model_id, 'depth', (i - 1)::INTEGER, depth_axis_km[i]
FROM cubes, range(1, len(depth_axis_km) + 1) t(i)
