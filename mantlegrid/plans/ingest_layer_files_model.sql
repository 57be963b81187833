WITH lines AS (
  SELECT f.model_id, f.kind, f.file_name,
    (row_number() OVER (PARTITION BY l.file_id ORDER BY l.line_no) - 1)::BIGINT AS row_no,
    list_transform(list_filter(regexp_split_to_array(l.line, '[ \t]+'), lambda x: x <> ''),
      lambda t: CASE WHEN isnan(TRY_CAST(t AS DOUBLE)) THEN NULL ELSE TRY_CAST(t AS DOUBLE) END) AS v
  FROM source_lines l JOIN source_files f USING (file_id)
  WHERE f.kind IN ('layer', 'coordinates')
), layers AS (
  SELECT model_id, TRY_CAST(string_split(file_name, '.')[4] AS INTEGER) AS layer, row_no,
    v[1] AS r_km, v[3] AS vp, v[4] AS dvp_pct, v[5] AS vs, v[6] AS dvs_pct
  FROM lines WHERE kind = 'layer'
), coords AS (
  SELECT model_id, row_no, v[2] AS lon, v[3] AS lat FROM lines WHERE kind = 'coordinates'
), radii AS (
  SELECT model_id, layer, round(avg(r_km), 9) AS m FROM layers GROUP BY model_id, layer
), flagged AS (
  SELECT *, CASE WHEN m IS NOT DISTINCT FROM lag(m) OVER (PARTITION BY model_id ORDER BY layer)
    THEN 0 ELSE 1 END AS starts
  FROM radii
), runs AS (
  SELECT *, sum(starts) OVER (PARTITION BY model_id ORDER BY layer) AS run FROM flagged
), shifted AS (
  SELECT model_id, layer,
    1000 * m + 100.0 * (row_number() OVER (PARTITION BY model_id, run ORDER BY layer) - 1) AS r
  FROM runs
), cells AS (
  SELECT l.model_id, s.r, (6371000 - s.r) / 1000 AS depth_km, c.lat, c.lon, l.vp, l.dvp_pct, l.vs, l.dvs_pct
  FROM layers l JOIN coords c USING (model_id, row_no) JOIN shifted s USING (model_id, layer)
), layer_r AS (SELECT DISTINCT model_id, r, depth_km FROM cells),
lats AS (SELECT DISTINCT model_id, lat FROM cells),
lons AS (SELECT DISTINCT model_id, lon FROM cells),
dense AS (
  SELECT d.model_id, d.r, d.depth_km, a.lat, o.lon, c.vp, c.dvp_pct, c.vs, c.dvs_pct
  FROM layer_r d JOIN lats a USING (model_id) JOIN lons o USING (model_id)
  LEFT JOIN cells c ON c.model_id = d.model_id AND c.depth_km = d.depth_km AND c.lat = a.lat AND c.lon = o.lon
), seamed AS (
  SELECT model_id FROM cells GROUP BY model_id HAVING bool_or(lon = -180)
), bip AS (
  SELECT model_id, r, depth_km, lat, CASE WHEN lon >= 180 THEN lon - 360 ELSE lon END AS lon, vp, dvp_pct, vs, dvs_pct
  FROM dense WHERE NOT (lon = 180 AND model_id IN (SELECT model_id FROM seamed))
), top2 AS (
  SELECT model_id, r, row_number() OVER (PARTITION BY model_id ORDER BY r DESC) AS k FROM layer_r
), pairs AS (
  SELECT model_id, min(r) AS r0, max(r) AS r1 FROM top2 WHERE k <= 2
  GROUP BY model_id HAVING count(*) = 2 AND max(r) <> 6371000
), ext AS (
  SELECT p.model_id, 6371000.0 AS r, 0.0 AS depth_km, a.lat, a.lon,
    a.vp + (6371000 - p.r0) * (b.vp - a.vp) / (p.r1 - p.r0) AS vp,
    a.dvp_pct + (6371000 - p.r0) * (b.dvp_pct - a.dvp_pct) / (p.r1 - p.r0) AS dvp_pct,
    a.vs + (6371000 - p.r0) * (b.vs - a.vs) / (p.r1 - p.r0) AS vs,
    a.dvs_pct + (6371000 - p.r0) * (b.dvs_pct - a.dvs_pct) / (p.r1 - p.r0) AS dvs_pct
  FROM pairs p
  JOIN bip a ON a.model_id = p.model_id AND a.r = p.r0
  JOIN bip b ON b.model_id = p.model_id AND b.r = p.r1 AND b.lat = a.lat AND b.lon = a.lon
), grid AS (
  SELECT * FROM bip UNION ALL SELECT * FROM ext
)
SELECT model_id,
  (dense_rank() OVER (PARTITION BY model_id ORDER BY r) - 1)::INTEGER AS r_idx,
  (dense_rank() OVER (PARTITION BY model_id ORDER BY lat) - 1)::INTEGER AS lat_idx,
  (dense_rank() OVER (PARTITION BY model_id ORDER BY lon) - 1)::INTEGER AS lon_idx,
  r, depth_km, lat, lon, vp, dvp_pct, vs, dvs_pct
FROM grid
