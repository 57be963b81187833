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
