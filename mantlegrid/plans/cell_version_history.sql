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
  WHERE abs(lat) <= 90 AND lon >= -180 AND lon <= 360 AND loaded_at IS NOT NULL
), states AS (
  SELECT *, concat_ws(';', coalesce(vpv::VARCHAR, '-'), coalesce(vph::VARCHAR, '-'), coalesce(vsv::VARCHAR, '-'),
    coalesce(vsh::VARCHAR, '-'), coalesce(rho::VARCHAR, '-'), coalesce(eta::VARCHAR, '-'),
    coalesce(dvp_pct::VARCHAR, '-'), coalesce(dvs_pct::VARCHAR, '-')) AS shown
  FROM cleaned
  QUALIFY row_number() OVER (PARTITION BY model_id, depth_km, lat, lon, loaded_at ORDER BY batch_id DESC,
    vpv DESC NULLS LAST, vph DESC NULLS LAST, vsv DESC NULLS LAST, vsh DESC NULLS LAST,
    rho DESC NULLS LAST, eta DESC NULLS LAST, dvp_pct DESC NULLS LAST, dvs_pct DESC NULLS LAST) = 1
), changed AS (
  SELECT * FROM states
  QUALIFY shown IS DISTINCT FROM lag(shown) OVER (PARTITION BY model_id, depth_km, lat, lon ORDER BY loaded_at)
)
SELECT model_id, depth_km, lat, lon, (row_number() OVER cell)::INTEGER AS version,
  loaded_at AS valid_from, lead(loaded_at) OVER cell AS valid_to, vpv, vph, vsv, vsh, rho, eta, dvp_pct, dvs_pct
FROM changed
WINDOW cell AS (PARTITION BY model_id, depth_km, lat, lon ORDER BY loaded_at)
