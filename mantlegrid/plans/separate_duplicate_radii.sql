WITH rows AS (
  SELECT l.file_id, l.line_no,
    list_filter(regexp_split_to_array(l.line, '[ \t]+'), lambda x: x <> '') AS toks
  FROM source_lines l JOIN source_files f USING (file_id)
  WHERE f.kind = 'profile'
), header AS (
  SELECT file_id, list_position(toks, 'r') AS r_pos FROM rows WHERE line_no = 1
), parsed AS (
  SELECT r.file_id, r.line_no, TRY_CAST(r.toks[h.r_pos] AS DOUBLE) AS v
  FROM rows r JOIN header h USING (file_id)
  WHERE r.line_no > 1 AND len(r.toks) > 0
), profile AS (
  SELECT file_id, line_no, CASE WHEN isnan(v) THEN NULL ELSE v END AS r FROM parsed
), flagged AS (
  SELECT *, CASE WHEN r IS NOT NULL AND r = lag(r) OVER (PARTITION BY file_id ORDER BY line_no)
    THEN 0 ELSE 1 END AS starts
  FROM profile
), runs AS (
  SELECT *, sum(starts) OVER (PARTITION BY file_id ORDER BY line_no) AS run FROM flagged
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY file_id, run ORDER BY line_no) AS k,
    count(*) OVER (PARTITION BY file_id, run) AS run_len
  FROM runs
)
SELECT file_id, line_no, r AS r_orig,
  CASE WHEN run_len >= 2 AND k = 1 THEN r - 0.1
       WHEN run_len >= 2 AND k = run_len THEN r + 0.1
       ELSE r END AS r
FROM placed
