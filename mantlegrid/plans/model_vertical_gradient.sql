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
, long AS (
  SELECT * FROM (SELECT model_id, depth_km, lat, lon, vpv, vph, vsv, vsh, rho, eta, dvp_pct, dvs_pct FROM merged)
  UNPIVOT INCLUDE NULLS (value FOR variable IN (vpv, vph, vsv, vsh, rho, eta, dvp_pct, dvs_pct))
), layers AS (
  SELECT model_id, depth_km AS depth_top_km, lead(depth_km) OVER (PARTITION BY model_id ORDER BY depth_km) AS depth_bottom_km
  FROM (SELECT DISTINCT model_id, depth_km FROM merged)
), pairs AS (
  SELECT model_id, depth_top_km, depth_bottom_km, variable
  FROM layers JOIN (SELECT DISTINCT model_id, variable FROM long WHERE value IS NOT NULL) USING (model_id)
  WHERE depth_bottom_km IS NOT NULL
), gradients AS (
  SELECT a.model_id, a.depth_km AS depth_top_km, a.variable, (a.value - b.value) / (b.depth_km - a.depth_km) AS gradient
  FROM long a
  JOIN layers l ON l.model_id = a.model_id AND l.depth_top_km = a.depth_km
  JOIN long b ON b.model_id = a.model_id AND b.depth_km = l.depth_bottom_km AND b.lat = a.lat AND b.lon = a.lon
    AND b.variable = a.variable
)
SELECT p.model_id, p.depth_top_km, p.depth_bottom_km, p.variable, count(g.gradient)::BIGINT AS n,
  avg(g.gradient) AS mean_gradient, max(abs(g.gradient)) AS max_abs_gradient
FROM pairs p LEFT JOIN gradients g USING (model_id, depth_top_km, variable)
GROUP BY ALL
