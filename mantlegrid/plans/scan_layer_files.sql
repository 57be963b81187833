WITH rows AS (
  SELECT f.model_id, TRY_CAST(string_split(f.file_name, '.')[4] AS INTEGER) AS layer,
    (row_number() OVER (PARTITION BY l.file_id ORDER BY l.line_no) - 1)::BIGINT AS row_no,
    list_filter(regexp_split_to_array(l.line, '[ \t]+'), lambda x: x <> '') AS toks
  FROM source_lines l JOIN source_files f USING (file_id)
  WHERE f.kind = 'layer'
), parsed AS (
  SELECT model_id, layer, row_no,
    TRY_CAST(toks[1] AS DOUBLE) AS r_km, TRY_CAST(toks[3] AS DOUBLE) AS vp, TRY_CAST(toks[4] AS DOUBLE) AS dvp_pct,
    TRY_CAST(toks[5] AS DOUBLE) AS vs, TRY_CAST(toks[6] AS DOUBLE) AS dvs_pct
  FROM rows
)
SELECT model_id, layer, row_no,
  CASE WHEN isnan(r_km) THEN NULL ELSE r_km END AS r_km,
  CASE WHEN isnan(vp) THEN NULL ELSE vp END AS vp,
  CASE WHEN isnan(dvp_pct) THEN NULL ELSE dvp_pct END AS dvp_pct,
  CASE WHEN isnan(vs) THEN NULL ELSE vs END AS vs,
  CASE WHEN isnan(dvs_pct) THEN NULL ELSE dvs_pct END AS dvs_pct
FROM parsed
