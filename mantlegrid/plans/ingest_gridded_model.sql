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
  SELECT model_id, bool_or(dvp_pct IS NOT NULL) AS has_dvp,
    bool_or(vpv IS NOT NULL OR vph IS NOT NULL OR vsv IS NOT NULL OR vsh IS NOT NULL) AS has_speed
  FROM merged GROUP BY model_id
), models AS (
  SELECT e.model_id, e.cmb_depth_km FROM earth_models e JOIN fills f USING (model_id)
  WHERE e.layout = 'gridded' AND f.has_dvp AND NOT f.has_speed
), mine AS (
  SELECT m.* FROM merged m JOIN models USING (model_id)
), seamed AS (
  SELECT model_id FROM mine GROUP BY model_id HAVING bool_or(lon = -180)
), bip AS (
  SELECT model_id, depth_km, lat, CASE WHEN lon >= 180 THEN lon - 360 ELSE lon END AS lon, dvp_pct, dvs_pct
  FROM mine WHERE NOT (lon = 180 AND model_id IN (SELECT model_id FROM seamed))
), depths AS (SELECT DISTINCT model_id, depth_km FROM bip),
lats AS (SELECT DISTINCT model_id, lat FROM bip),
lons AS (SELECT DISTINCT model_id, lon FROM bip),
dense AS (
  SELECT d.model_id, d.depth_km, a.lat, o.lon, b.dvp_pct, b.dvs_pct
  FROM depths d JOIN lats a USING (model_id) JOIN lons o USING (model_id)
  LEFT JOIN bip b ON b.model_id = d.model_id AND b.depth_km = d.depth_km AND b.lat = a.lat AND b.lon = o.lon
), bounds AS (
  SELECT model_id, 0.0::DOUBLE AS depth_km FROM models
  UNION SELECT model_id, cmb_depth_km FROM models
), added AS (
  SELECT b.model_id, b.depth_km, 6371000 - 1000 * b.depth_km AS rt
  FROM bounds b SEMI JOIN depths d USING (model_id)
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
    a.dvp_pct + (p.rt - p.r0) * (b.dvp_pct - a.dvp_pct) / (p.r1 - p.r0) AS dvp_pct,
    a.dvs_pct + (p.rt - p.r0) * (b.dvs_pct - a.dvs_pct) / (p.r1 - p.r0) AS dvs_pct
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
  6371000 - 1000 * depth_km AS r, depth_km, lat, lon, dvp_pct, dvs_pct
FROM grid
