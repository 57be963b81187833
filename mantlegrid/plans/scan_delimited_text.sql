WITH rows AS (
  SELECT l.file_id, l.line_no,
    list_filter(regexp_split_to_array(l.line, '[ \t]+'), lambda x: x <> '') AS toks
  FROM source_lines l JOIN source_files f USING (file_id)
  WHERE f.kind IN ('keyed_table', 'profile')
), header AS (
  SELECT file_id, toks AS names FROM rows WHERE line_no = 1
), fields AS (
  SELECT file_id, i, names[i] AS field FROM header, range(1, len(names) + 1) t(i)
), parsed AS (
  SELECT r.file_id, r.line_no, f.field, TRY_CAST(r.toks[f.i] AS DOUBLE) AS v
  FROM rows r JOIN fields f USING (file_id)
  WHERE r.line_no > 1 AND len(r.toks) > 0
)
SELECT file_id, line_no, field, CASE WHEN isnan(v) THEN NULL ELSE v END AS value
FROM parsed
