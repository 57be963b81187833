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
, fills AS (
  SELECT model_id, bool_or(vsv IS NOT NULL) AS f_vsv, bool_or(vsh IS NOT NULL) AS f_vsh,
    bool_or(vpv IS NOT NULL) AS f_vpv, bool_or(rho IS NOT NULL) AS f_rho, bool_or(vph IS NOT NULL) AS f_vph
  FROM merged GROUP BY model_id
), models AS (
  SELECT e.model_id FROM earth_models e JOIN fills f USING (model_id)
  WHERE e.layout = 'gridded' AND f.f_vsv AND f.f_vsh AND f.f_vpv AND f.f_rho AND NOT f.f_vph
), mine AS (
  SELECT m.* FROM merged m JOIN models USING (model_id)
), depths AS (SELECT DISTINCT model_id, depth_km FROM mine),
lats AS (SELECT DISTINCT model_id, lat FROM mine),
lons AS (SELECT DISTINCT model_id, lon FROM mine),
dense AS (
  SELECT d.model_id, d.depth_km, a.lat, o.lon, c.vsv, c.vsh, c.vpv, c.rho
  FROM depths d JOIN lats a USING (model_id) JOIN lons o USING (model_id)
  LEFT JOIN mine c ON c.model_id = d.model_id AND c.depth_km = d.depth_km AND c.lat = a.lat AND c.lon = o.lon
), means AS (
  SELECT model_id, depth_km, avg(vsv) AS m_vsv, avg(vsh) AS m_vsh, avg(vpv) AS m_vpv
  FROM dense GROUP BY model_id, depth_km
), perturbed AS (
  SELECT d.model_id, d.depth_km, d.lat, d.lon, d.vsv, d.vsh, d.vpv AS vp, d.rho,
    CASE WHEN m.m_vsv = 0 THEN NULL ELSE 100 * (d.vsv - m.m_vsv) / m.m_vsv END AS dvsv_pct,
    CASE WHEN m.m_vsh = 0 THEN NULL ELSE 100 * (d.vsh - m.m_vsh) / m.m_vsh END AS dvsh_pct,
    CASE WHEN m.m_vpv = 0 THEN NULL ELSE 100 * (d.vpv - m.m_vpv) / m.m_vpv END AS dvp_pct
  FROM dense d JOIN means m USING (model_id, depth_km)
), seamed AS (
  SELECT model_id FROM mine GROUP BY model_id HAVING bool_or(lon = -180)
), grid AS (
  SELECT model_id, depth_km, lat, CASE WHEN lon >= 180 THEN lon - 360 ELSE lon END AS lon,
    vsv, vsh, vp, rho, dvsv_pct, dvsh_pct, dvp_pct
  FROM perturbed WHERE NOT (lon = 180 AND model_id IN (SELECT model_id FROM seamed))
)
SELECT model_id,
  (dense_rank() OVER (PARTITION BY model_id ORDER BY 6371000 - 1000 * depth_km) - 1)::INTEGER AS r_idx,
  (dense_rank() OVER (PARTITION BY model_id ORDER BY lat) - 1)::INTEGER AS lat_idx,
  (dense_rank() OVER (PARTITION BY model_id ORDER BY lon) - 1)::INTEGER AS lon_idx,
  6371000 - 1000 * depth_km AS r, depth_km, lat, lon, vsv, vsh, vp, rho, dvsv_pct, dvsh_pct, dvp_pct
FROM grid
