WITH cleaned AS (
  SELECT model_id, depth_km, lat, lon, batch_id, loaded_at,
    date_trunc('quarter', loaded_at) + INTERVAL 3 MONTH AS released_at,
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
), states AS (
  SELECT * FROM cleaned
  QUALIFY row_number() OVER (PARTITION BY model_id, depth_km, lat, lon, released_at ORDER BY loaded_at DESC, batch_id DESC,
    vpv DESC NULLS LAST, vph DESC NULLS LAST, vsv DESC NULLS LAST, vsh DESC NULLS LAST,
    rho DESC NULLS LAST, eta DESC NULLS LAST, dvp_pct DESC NULLS LAST, dvs_pct DESC NULLS LAST) = 1
), long AS (
  SELECT * FROM (SELECT * EXCLUDE (batch_id, loaded_at) FROM states)
  UNPIVOT INCLUDE NULLS (value FOR variable IN (vpv, vph, vsv, vsh, rho, eta, dvp_pct, dvs_pct))
), pairs AS (
  SELECT *, lag(value) OVER (PARTITION BY model_id, depth_km, lat, lon, variable ORDER BY released_at) AS old FROM long
)
SELECT released_at, model_id, variable,
  count(*) FILTER (value IS NOT NULL AND old IS NULL) AS n_added,
  count(*) FILTER (value IS NULL AND old IS NOT NULL) AS n_removed,
  count(*) FILTER (value <> old) AS n_changed,
  max(abs(value - old)) FILTER (value <> old) AS max_abs_change
FROM pairs
GROUP BY ALL
HAVING n_added + n_removed + n_changed > 0
