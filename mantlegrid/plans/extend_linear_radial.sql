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
, depths AS (
  SELECT DISTINCT model_id, depth_km, 6371000 - 1000 * depth_km AS r FROM merged
), layered AS (
  SELECT model_id FROM depths GROUP BY model_id HAVING count(*) >= 2
), bounds AS (
  SELECT model_id, 0.0 AS depth_km, 'top' AS side FROM layered
  UNION
  SELECT l.model_id, m.cmb_depth_km, 'bottom' FROM layered l JOIN earth_models m USING (model_id)
), added AS (
  SELECT b.* FROM bounds b ANTI JOIN depths d USING (model_id, depth_km)
), layer_order AS (
  SELECT model_id, r,
    row_number() OVER (PARTITION BY model_id ORDER BY r DESC) AS from_top,
    row_number() OVER (PARTITION BY model_id ORDER BY r ASC) AS from_bottom
  FROM depths
), pairs AS (
  SELECT a.model_id, a.depth_km, 6371000 - 1000 * a.depth_km AS rt, min(k.r) AS r0, max(k.r) AS r1
  FROM added a JOIN layer_order k ON k.model_id = a.model_id
    AND ((a.side = 'top' AND k.from_top <= 2) OR (a.side = 'bottom' AND k.from_bottom <= 2))
  GROUP BY a.model_id, a.depth_km
), columns_ AS (
  SELECT DISTINCT model_id, lat, lon FROM merged
), lo AS (
  SELECT *, 6371000 - 1000 * depth_km AS r FROM merged
)
SELECT p.model_id, p.depth_km, c.lat, c.lon,
  a.vpv + (p.rt - p.r0) * (b.vpv - a.vpv) / (p.r1 - p.r0) AS vpv,
  a.vph + (p.rt - p.r0) * (b.vph - a.vph) / (p.r1 - p.r0) AS vph,
  a.vsv + (p.rt - p.r0) * (b.vsv - a.vsv) / (p.r1 - p.r0) AS vsv,
  a.vsh + (p.rt - p.r0) * (b.vsh - a.vsh) / (p.r1 - p.r0) AS vsh,
  a.rho + (p.rt - p.r0) * (b.rho - a.rho) / (p.r1 - p.r0) AS rho,
  a.eta + (p.rt - p.r0) * (b.eta - a.eta) / (p.r1 - p.r0) AS eta,
  a.dvp_pct + (p.rt - p.r0) * (b.dvp_pct - a.dvp_pct) / (p.r1 - p.r0) AS dvp_pct,
  a.dvs_pct + (p.rt - p.r0) * (b.dvs_pct - a.dvs_pct) / (p.r1 - p.r0) AS dvs_pct
FROM pairs p JOIN columns_ c USING (model_id)
LEFT JOIN lo a ON a.model_id = p.model_id AND a.r = p.r0 AND a.lat = c.lat AND a.lon = c.lon
LEFT JOIN lo b ON b.model_id = p.model_id AND b.r = p.r1 AND b.lat = c.lat AND b.lon = c.lon
