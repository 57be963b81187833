WITH rows AS (
  SELECT f.model_id, l.file_id, l.line_no,
    list_filter(regexp_split_to_array(l.line, '[ \t]+'), lambda x: x <> '') AS toks
  FROM source_lines l JOIN source_files f USING (file_id)
  WHERE f.kind = 'token_cube'
), offsets AS (
  SELECT *, coalesce(sum(len(toks)) OVER (PARTITION BY file_id ORDER BY line_no
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start
  FROM rows
), tokens AS (
  SELECT model_id, file_id, (start + i - 1)::BIGINT AS pos, TRY_CAST(toks[i] AS DOUBLE) AS v
  FROM offsets, range(1, len(toks) + 1) t(i)
), counts AS (
  SELECT file_id, count(*) AS n_tokens FROM tokens GROUP BY file_id
), cells AS (
  SELECT t.model_id,
    m.depth_axis_km[(t.pos // (m.n_lat * m.n_lon)) + 1] AS depth_km,
    90 - (((t.pos // m.n_lon) % m.n_lat) + 0.5) * 180.0 / m.n_lat AS lat,
    -180 + (((t.pos % m.n_lon) + m.n_lon // 2) % m.n_lon + 0.5) * 360.0 / m.n_lon AS lon,
    CASE WHEN isnan(t.v) THEN NULL ELSE t.v END AS dvp_pct
  FROM tokens t JOIN counts c USING (file_id) JOIN earth_models m USING (model_id)
  WHERE c.n_tokens = m.n_r * m.n_lat * m.n_lon
), depths AS (SELECT DISTINCT model_id, depth_km FROM cells),
models AS (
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
  JOIN cells a ON a.model_id = p.model_id AND 6371000 - 1000 * a.depth_km = p.r0
  JOIN cells b ON b.model_id = p.model_id AND 6371000 - 1000 * b.depth_km = p.r1 AND b.lat = a.lat AND b.lon = a.lon
), grid AS (
  SELECT * FROM cells UNION ALL SELECT * FROM ext
)
SELECT model_id,
  (dense_rank() OVER (PARTITION BY model_id ORDER BY 6371000 - 1000 * depth_km) - 1)::INTEGER AS r_idx,
  (dense_rank() OVER (PARTITION BY model_id ORDER BY lat) - 1)::INTEGER AS lat_idx,
  (dense_rank() OVER (PARTITION BY model_id ORDER BY lon) - 1)::INTEGER AS lon_idx,
  6371000 - 1000 * depth_km AS r, depth_km, lat, lon, dvp_pct
FROM grid
