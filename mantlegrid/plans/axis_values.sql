WITH rows AS (
  SELECT l.file_id, l.line_no,
    list_filter(regexp_split_to_array(l.line, '[ \t]+'), lambda x: x <> '') AS toks
  FROM source_lines l JOIN source_files f USING (file_id)
  WHERE f.kind = 'keyed_table' AND l.line_no > 1
), vals AS (
  SELECT file_id, line_no, 'lat' AS dim, TRY_CAST(toks[1] AS DOUBLE) AS value FROM rows
  UNION ALL SELECT file_id, line_no, 'lon', TRY_CAST(toks[2] AS DOUBLE) FROM rows
  UNION ALL SELECT file_id, line_no, 'depth', TRY_CAST(toks[3] AS DOUBLE) FROM rows
), agg AS (
  SELECT file_id, dim, value, count(*)::BIGINT AS n, min(line_no)::BIGINT AS first_line
  FROM vals WHERE value IS NOT NULL AND NOT isnan(value)
  GROUP BY file_id, dim, value
)
SELECT file_id, dim, value, n, first_line,
  (row_number() OVER (PARTITION BY file_id, dim ORDER BY first_line, value))::INTEGER AS ord
FROM agg
