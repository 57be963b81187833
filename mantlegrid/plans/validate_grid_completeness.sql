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
, filled AS (
  SELECT model_id, max(CASE WHEN vpv IS NOT NULL THEN 1 ELSE 0 END) AS vpv, max(CASE WHEN vph IS NOT NULL THEN 1 ELSE 0 END) AS vph, max(CASE WHEN vsv IS NOT NULL THEN 1 ELSE 0 END) AS vsv, max(CASE WHEN vsh IS NOT NULL THEN 1 ELSE 0 END) AS vsh, max(CASE WHEN rho IS NOT NULL THEN 1 ELSE 0 END) AS rho, max(CASE WHEN eta IS NOT NULL THEN 1 ELSE 0 END) AS eta, max(CASE WHEN dvp_pct IS NOT NULL THEN 1 ELSE 0 END) AS dvp_pct, max(CASE WHEN dvs_pct IS NOT NULL THEN 1 ELSE 0 END) AS dvs_pct FROM merged GROUP BY model_id
), counts AS (
  SELECT m.model_id, count(*) AS n_cells,
    sum(CASE WHEN (f.vpv = 0 OR m.vpv IS NULL) AND (f.vph = 0 OR m.vph IS NULL) AND (f.vsv = 0 OR m.vsv IS NULL) AND (f.vsh = 0 OR m.vsh IS NULL) AND (f.rho = 0 OR m.rho IS NULL) AND (f.eta = 0 OR m.eta IS NULL) AND (f.dvp_pct = 0 OR m.dvp_pct IS NULL) AND (f.dvs_pct = 0 OR m.dvs_pct IS NULL) THEN 1 ELSE 0 END) AS n_null_cells,
    count(DISTINCT m.depth_km) AS n_depth, count(DISTINCT m.lat) AS n_lat, count(DISTINCT m.lon) AS n_lon
  FROM merged m JOIN filled f USING (model_id)
  GROUP BY m.model_id
)
SELECT model_id, n_depth::BIGINT AS n_depth, n_lat::BIGINT AS n_lat, n_lon::BIGINT AS n_lon,
  n_cells::BIGINT AS n_cells, (n_depth * n_lat * n_lon - n_cells)::BIGINT AS n_missing,
  n_null_cells::BIGINT AS n_null_cells, (n_depth * n_lat * n_lon - n_cells) = 0 AS complete
FROM counts
