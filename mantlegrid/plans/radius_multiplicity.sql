WITH rows AS (
  SELECT l.file_id, l.line_no,
    list_filter(regexp_split_to_array(l.line, '[ \t]+'), lambda x: x <> '') AS toks
  FROM source_lines l JOIN source_files f USING (file_id)
  WHERE f.kind = 'profile'
), header AS (
  SELECT file_id, list_position(toks, 'r') AS r_pos FROM rows WHERE line_no = 1
), parsed AS (
  SELECT r.file_id, r.line_no, TRY_CAST(r.toks[h.r_pos] AS DOUBLE) AS r
  FROM rows r JOIN header h USING (file_id)
  WHERE r.line_no > 1 AND len(r.toks) > 0
)
SELECT file_id, r, count(*)::BIGINT AS n, min(line_no)::BIGINT AS first_line
FROM parsed
WHERE r IS NOT NULL AND NOT isnan(r)
GROUP BY file_id, r
