WITH lines AS (
  SELECT f.model_id, f.kind, f.file_name, l.file_id,
    (row_number() OVER (PARTITION BY l.file_id ORDER BY l.line_no) - 1)::BIGINT AS row_no,
    list_filter(regexp_split_to_array(l.line, '[ \t]+'), lambda x: x <> '') AS toks
  FROM source_lines l JOIN source_files f USING (file_id)
  WHERE f.kind IN ('layer', 'coordinates')
), nums AS (
  SELECT model_id, kind, file_name, row_no,
    list_transform(toks, lambda t: CASE WHEN isnan(TRY_CAST(t AS DOUBLE)) THEN NULL ELSE TRY_CAST(t AS DOUBLE) END) AS v
  FROM lines
), layers AS (
  SELECT model_id, TRY_CAST(string_split(file_name, '.')[4] AS INTEGER) AS layer, row_no,
    v[1] AS r_km, v[3] AS vp, v[4] AS dvp_pct, v[5] AS vs, v[6] AS dvs_pct
  FROM nums WHERE kind = 'layer'
), coords AS (
  SELECT model_id, row_no, v[2] AS lon, v[3] AS lat FROM nums WHERE kind = 'coordinates'
)
SELECT l.model_id, l.layer, l.row_no, c.lat, c.lon, l.r_km, l.vp, l.dvp_pct, l.vs, l.dvs_pct
FROM layers l JOIN coords c USING (model_id, row_no)
