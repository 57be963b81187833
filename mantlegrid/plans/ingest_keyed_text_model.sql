WITH rows AS (
  SELECT f.model_id, l.line_no,
    list_filter(regexp_split_to_array(l.line, '[ \t]+'), lambda x: x <> '') AS toks
  FROM source_lines l JOIN source_files f USING (file_id)
  WHERE f.kind = 'keyed_table' AND l.line_no > 1
), parsed AS (
  SELECT model_id, line_no,
    TRY_CAST(toks[1] AS DOUBLE) AS lat, TRY_CAST(toks[2] AS DOUBLE) AS lon0,
    TRY_CAST(toks[3] AS DOUBLE) AS depth_km, TRY_CAST(toks[4] AS DOUBLE) AS dvp
  FROM rows WHERE len(toks) > 0
), keyed AS (
  SELECT model_id, line_no, lat, (lon0 + 180) - 360 * floor((lon0 + 180) / 360) - 180 AS lon, depth_km,
    CASE WHEN isnan(dvp) THEN NULL ELSE dvp END AS dvp_pct
  FROM parsed
  WHERE lat IS NOT NULL AND NOT isnan(lat) AND lon0 IS NOT NULL AND NOT isnan(lon0)
    AND depth_km IS NOT NULL AND NOT isnan(depth_km)
), cells AS (
  SELECT model_id, depth_km, lat, lon, arg_max(dvp_pct, line_no) AS dvp_pct
  FROM keyed GROUP BY model_id, depth_km, lat, lon
), depths AS (SELECT DISTINCT model_id, depth_km FROM cells),
lats AS (SELECT DISTINCT model_id, lat FROM cells),
lons AS (SELECT DISTINCT model_id, lon FROM cells),
dense AS (
  SELECT d.model_id, d.depth_km, a.lat, o.lon, c.dvp_pct
  FROM depths d JOIN lats a USING (model_id) JOIN lons o USING (model_id)
  LEFT JOIN cells c ON c.model_id = d.model_id AND c.depth_km = d.depth_km AND c.lat = a.lat AND c.lon = o.lon
), models AS (
  SELECT e.model_id, e.cmb_depth_km FROM earth_models e SEMI JOIN depths d USING (model_id)
), bounds AS (
  SELECT model_id, 0.0::DOUBLE AS depth_km FROM models
  UNION SELECT model_id, cmb_depth_km FROM models
), added AS (
  SELECT b.model_id, b.depth_km, 6371000 - 1000 * b.depth_km AS rt
  FROM bounds b
  WHERE NOT EXISTS (SELECT 1 FROM depths x WHERE x.model_id = b.model_id AND x.depth_km = b.depth_km)
), nearest AS (
  SELECT a.model_id, a.depth_km, a.rt, 6371000 - 1000 * d.depth_km AS r,
    row_number() OVER (PARTITION BY a.model_id, a.depth_km
      ORDER BY abs(6371000 - 1000 * d.depth_km - a.rt), 6371000 - 1000 * d.depth_km DESC) AS k
  FROM added a JOIN depths d USING (model_id)
), pairs AS (
  SELECT model_id, depth_km, rt, min(r) AS r0, max(r) AS r1
  FROM nearest WHERE k <= 2 GROUP BY model_id, depth_km, rt HAVING count(*) = 2
), ext AS (
  SELECT p.model_id, p.depth_km, a.lat, a.lon,
    a.dvp_pct + (p.rt - p.r0) * (b.dvp_pct - a.dvp_pct) / (p.r1 - p.r0) AS dvp_pct
  FROM pairs p
  JOIN dense a ON a.model_id = p.model_id AND 6371000 - 1000 * a.depth_km = p.r0
  JOIN dense b ON b.model_id = p.model_id AND 6371000 - 1000 * b.depth_km = p.r1 AND b.lat = a.lat AND b.lon = a.lon
), grid AS (
  SELECT * FROM dense UNION ALL SELECT * FROM ext
)
SELECT model_id,
  (dense_rank() OVER (PARTITION BY model_id ORDER BY 6371000 - 1000 * depth_km) - 1)::INTEGER AS r_idx,
  (dense_rank() OVER (PARTITION BY model_id ORDER BY lat) - 1)::INTEGER AS lat_idx,
  (dense_rank() OVER (PARTITION BY model_id ORDER BY lon) - 1)::INTEGER AS lon_idx,
  6371000 - 1000 * depth_km AS r, depth_km, lat, lon, dvp_pct
FROM grid
