WITH reference AS (
  WITH profile AS (
    WITH rows AS (
      SELECT f.model_id, l.file_id, l.line_no,
        list_filter(regexp_split_to_array(l.line, '[ \t]+'), lambda x: x <> '') AS toks
      FROM source_lines l JOIN source_files f USING (file_id)
      WHERE f.kind = 'profile'
    ), header AS (
      SELECT file_id, toks AS names FROM rows WHERE line_no = 1
    ), parsed AS (
      SELECT r.model_id, r.file_id, r.line_no,
        list_transform(h.names, lambda n: TRY_CAST(r.toks[list_position(h.names, n)] AS DOUBLE)) AS vals, h.names
      FROM rows r JOIN header h USING (file_id)
      WHERE r.line_no > 1 AND len(r.toks) > 0
    ), fields AS (
      SELECT model_id, file_id, line_no,
        vals[list_position(names, 'r')] AS r0, vals[list_position(names, 'rho')] AS rho,
        vals[list_position(names, 'vpv')] AS vpv, vals[list_position(names, 'vsv')] AS vsv,
        vals[list_position(names, 'qkappa')] AS qkappa, vals[list_position(names, 'qmu')] AS qmu,
        vals[list_position(names, 'vph')] AS vph, vals[list_position(names, 'vsh')] AS vsh,
        vals[list_position(names, 'eta')] AS eta
      FROM parsed
    ), clean AS (
      SELECT model_id, file_id, line_no,
        CASE WHEN isnan(r0) THEN NULL ELSE r0 END AS r,
        CASE WHEN isnan(rho) THEN NULL ELSE rho END AS rho,
        CASE WHEN isnan(vpv) THEN NULL ELSE vpv END AS vpv,
        CASE WHEN isnan(vsv) THEN NULL ELSE vsv END AS vsv,
        CASE WHEN isnan(qkappa) THEN NULL ELSE qkappa END AS qkappa,
        CASE WHEN isnan(qmu) THEN NULL ELSE qmu END AS qmu,
        CASE WHEN isnan(vph) THEN NULL ELSE vph END AS vph,
        CASE WHEN isnan(vsh) THEN NULL ELSE vsh END AS vsh,
        CASE WHEN isnan(eta) THEN NULL ELSE eta END AS eta
      FROM fields
    ), flagged AS (
      SELECT *, CASE WHEN r IS NOT NULL AND r = lag(r) OVER (PARTITION BY file_id ORDER BY line_no)
        THEN 0 ELSE 1 END AS starts
      FROM clean
    ), runs AS (
      SELECT *, sum(starts) OVER (PARTITION BY file_id ORDER BY line_no) AS run FROM flagged
    ), placed AS (
      SELECT *, row_number() OVER (PARTITION BY file_id, run ORDER BY line_no) AS k,
        count(*) OVER (PARTITION BY file_id, run) AS run_len
      FROM runs
    ), separated AS (
      SELECT *, CASE WHEN run_len >= 2 AND k = 1 THEN r - 0.1
                     WHEN run_len >= 2 AND k = run_len THEN r + 0.1 ELSE r END AS r_sep
      FROM placed
    )
    SELECT model_id,
      (row_number() OVER (PARTITION BY model_id ORDER BY r_sep, line_no) - 1)::INTEGER AS r_idx,
      r_sep AS r, (6371000 - r_sep) / 1000 AS depth_km, rho, vpv, vsv, vph, vsh, eta, qkappa, qmu,
      CASE WHEN vpv = 0 OR vph = 0 THEN 0.0 ELSE 2 * vpv * vph / (vpv + vph) END AS vp,
      CASE WHEN vsv = 0 OR vsh = 0 THEN 0.0 ELSE 2 * vsv * vsh / (vsv + vsh) END AS vs
    FROM separated
  ), cleaned AS (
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
  , targets AS (
    SELECT DISTINCT m.model_id, m.depth_km, 6371000 - 1000 * m.depth_km AS r, e.reference_model_id AS ref
    FROM merged m JOIN earth_models e USING (model_id)
    WHERE e.reference_model_id IS NOT NULL
  ), brackets AS (
    SELECT t.model_id, t.depth_km, t.r, t.ref,
      max(p.r) FILTER (WHERE p.r <= t.r) AS r_lo, min(p.r) FILTER (WHERE p.r >= t.r) AS r_hi
    FROM targets t LEFT JOIN profile p ON p.model_id = t.ref
    GROUP BY t.model_id, t.depth_km, t.r, t.ref
  )
  SELECT b.model_id, b.depth_km, b.r,
    CASE WHEN b.r_lo IS NULL OR b.r_hi IS NULL THEN NULL WHEN b.r_lo = b.r THEN l.vp
         ELSE l.vp + (b.r - b.r_lo) / (b.r_hi - b.r_lo) * (h.vp - l.vp) END AS vp_ref,
    CASE WHEN b.r_lo IS NULL OR b.r_hi IS NULL THEN NULL WHEN b.r_lo = b.r THEN l.vs
         ELSE l.vs + (b.r - b.r_lo) / (b.r_hi - b.r_lo) * (h.vs - l.vs) END AS vs_ref,
    CASE WHEN b.r_lo IS NULL OR b.r_hi IS NULL THEN NULL WHEN b.r_lo = b.r THEN l.rho
         ELSE l.rho + (b.r - b.r_lo) / (b.r_hi - b.r_lo) * (h.rho - l.rho) END AS rho_ref
  FROM brackets b
  LEFT JOIN profile l ON l.model_id = b.ref AND l.r = b.r_lo
  LEFT JOIN profile h ON h.model_id = b.ref AND h.r = b.r_hi
), cleaned AS (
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
, iso AS (
  SELECT m.model_id, m.depth_km, m.lat, m.lon,
    m.vpv * f.factor AS vp,
    sqrt(2.0 / 3.0 * (m.vsv * f.factor) * (m.vsv * f.factor) + 1.0 / 3.0 * (m.vsh * f.factor) * (m.vsh * f.factor)) AS vs
  FROM merged m
  JOIN (SELECT model_id, CASE WHEN lower(trim(velocity_unit)) = 'km/s' THEN 1000.0 ELSE 1.0 END AS factor
        FROM earth_models WHERE reference_model_id IS NOT NULL) f USING (model_id)
)
SELECT i.model_id, i.depth_km, i.lat, i.lon, i.vp, i.vs, r.vp_ref, r.vs_ref,
  CASE WHEN r.vp_ref = 0 THEN NULL ELSE 100 * (i.vp - r.vp_ref) / r.vp_ref END AS dlnvp_pct,
  CASE WHEN r.vs_ref = 0 THEN NULL ELSE 100 * (i.vs - r.vs_ref) / r.vs_ref END AS dlnvs_pct
FROM iso i LEFT JOIN reference r USING (model_id, depth_km)
