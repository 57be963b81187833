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
, west AS (SELECT * FROM merged WHERE lon = -180), east AS (SELECT * FROM merged WHERE lon = 180),
pairs AS (
  SELECT w.model_id,
    (w.vpv IS DISTINCT FROM e.vpv) OR (w.vph IS DISTINCT FROM e.vph) OR (w.vsv IS DISTINCT FROM e.vsv)
      OR (w.vsh IS DISTINCT FROM e.vsh) OR (w.rho IS DISTINCT FROM e.rho) OR (w.eta IS DISTINCT FROM e.eta)
      OR (w.dvp_pct IS DISTINCT FROM e.dvp_pct) OR (w.dvs_pct IS DISTINCT FROM e.dvs_pct) AS differ,
    greatest(abs(w.vpv - e.vpv), abs(w.vph - e.vph), abs(w.vsv - e.vsv), abs(w.vsh - e.vsh),
      abs(w.rho - e.rho), abs(w.eta - e.eta), abs(w.dvp_pct - e.dvp_pct), abs(w.dvs_pct - e.dvs_pct)) AS diff
  FROM west w JOIN east e USING (model_id, depth_km, lat)
), seamed AS (
  SELECT model_id FROM merged GROUP BY model_id
  HAVING bool_or(lon = -180) AND bool_or(lon = 180)
)
SELECT s.model_id, count(p.model_id)::BIGINT AS n_pairs,
  coalesce(sum(CASE WHEN p.differ THEN 1 ELSE 0 END), 0)::BIGINT AS n_differ,
  max(p.diff) AS max_abs_diff
FROM seamed s LEFT JOIN pairs p USING (model_id)
GROUP BY s.model_id
