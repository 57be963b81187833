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
SELECT model_id,
  min(6371000 - 1000 * depth_km) AS r_min, max(6371000 - 1000 * depth_km) AS r_max,
  count(DISTINCT depth_km)::BIGINT AS n_r,
  min(lat) AS lat_min, max(lat) AS lat_max, count(DISTINCT lat)::BIGINT AS n_lat,
  min(lon) AS lon_min, max(lon) AS lon_max, count(DISTINCT lon)::BIGINT AS n_lon
FROM merged
GROUP BY model_id
