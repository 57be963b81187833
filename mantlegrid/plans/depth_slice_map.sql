WITH cleaned AS (
  SELECT model_id, depth_km, lat, lon, batch_id, loaded_at,
    CASE WHEN isnan(vpv) OR vpv = -99999.0 THEN NULL ELSE vpv END AS vpv,
    CASE WHEN isnan(vph) OR vph = -99999.0 THEN NULL ELSE vph END AS vph,
    CASE WHEN isnan(vsv) OR vsv = -99999.0 THEN NULL ELSE vsv END AS vsv,
    CASE WHEN isnan(vsh) OR vsh = -99999.0 THEN NULL ELSE vsh END AS vsh,
    CASE WHEN isnan(rho) OR rho = -99999.0 THEN NULL ELSE rho END AS rho,
    CASE WHEN isnan(eta) OR eta = -99999.0 THEN NULL ELSE eta END AS eta,
    CASE WHEN isnan(dvp_pct) OR dvp_pct = -99999.0 THEN NULL ELSE dvp_pct END AS dvp_pct,
    CASE WHEN isnan(dvs_pct) OR dvs_pct = -99999.0 THEN NULL ELSE dvs_pct END AS dvs_pct
  FROM grid_cells
  WHERE abs(lat) <= 90 AND lon >= -180 AND lon <= 360
), ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY model_id, depth_km, lat, lon ORDER BY loaded_at DESC, batch_id DESC,
      vpv DESC NULLS LAST, vph DESC NULLS LAST, vsv DESC NULLS LAST, vsh DESC NULLS LAST,
      rho DESC NULLS LAST, eta DESC NULLS LAST, dvp_pct DESC NULLS LAST, dvs_pct DESC NULLS LAST) AS rn,
    count(*) OVER (PARTITION BY model_id, depth_km, lat, lon) AS n_deliveries,
    min(batch_id) OVER (PARTITION BY model_id, depth_km, lat, lon)
      <> max(batch_id) OVER (PARTITION BY model_id, depth_km, lat, lon) AS revised
  FROM cleaned
), merged AS (
  SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
)
, layer_order AS (
  SELECT model_id, r, (row_number() OVER (PARTITION BY model_id ORDER BY r) - 1) AS i,
    count(*) OVER (PARTITION BY model_id) AS n
  FROM (SELECT DISTINCT model_id, 6371000 - 1000 * depth_km AS r FROM merged)
), targets AS (
  SELECT m.model_id, m.n, t.depth_km::DOUBLE AS depth_km, 6371000 - 1000 * t.depth_km::DOUBLE AS rt
  FROM (SELECT DISTINCT model_id, n FROM layer_order WHERE n >= 2) m
  CROSS JOIN (VALUES (100.0), (400.0), (700.0), (1000.0), (1500.0), (2000.0), (2500.0), (2800.0)) t(depth_km)
), brackets AS (
  SELECT g.model_id, g.depth_km, g.rt,
    least(greatest(count(o.r) FILTER (WHERE o.r <= g.rt) - 1, 0), g.n - 2) AS j
  FROM targets g JOIN layer_order o USING (model_id)
  GROUP BY g.model_id, g.depth_km, g.rt, g.n
), weights AS (
  SELECT b.model_id, b.depth_km, a.r AS r0, c.r AS r1, (b.rt - a.r) / (c.r - a.r) AS t
  FROM brackets b
  JOIN layer_order a ON a.model_id = b.model_id AND a.i = b.j
  JOIN layer_order c ON c.model_id = b.model_id AND c.i = b.j + 1
), filled AS (
  SELECT DISTINCT model_id, variable FROM (
    UNPIVOT (SELECT model_id, vpv, vph, vsv, vsh, rho, eta, dvp_pct, dvs_pct FROM merged)
    ON vpv, vph, vsv, vsh, rho, eta, dvp_pct, dvs_pct INTO NAME variable VALUE value
  ) WHERE value IS NOT NULL
), lats AS (
  SELECT DISTINCT model_id, lat FROM merged
), lons AS (
  SELECT DISTINCT model_id, lon FROM merged
), long AS (
  UNPIVOT (SELECT model_id, 6371000 - 1000 * depth_km AS r, lat, lon, vpv, vph, vsv, vsh, rho, eta, dvp_pct, dvs_pct
           FROM merged)
  ON vpv, vph, vsv, vsh, rho, eta, dvp_pct, dvs_pct INTO NAME variable VALUE value
)
SELECT w.model_id, w.depth_km, la.lat, lo.lon, f.variable,
  CASE WHEN w.t = 0 THEN v0.value WHEN w.t = 1 THEN v1.value
       ELSE (1 - w.t) * v0.value + w.t * v1.value END AS value
FROM weights w
JOIN lats la USING (model_id)
JOIN lons lo USING (model_id)
JOIN filled f USING (model_id)
LEFT JOIN long v0 ON v0.model_id = w.model_id AND v0.r = w.r0 AND v0.lat = la.lat AND v0.lon = lo.lon AND v0.variable = f.variable
LEFT JOIN long v1 ON v1.model_id = w.model_id AND v1.r = w.r1 AND v1.lat = la.lat AND v1.lon = lo.lon AND v1.variable = f.variable
