WITH cube AS (
  WITH rows AS (
    SELECT f.model_id, l.file_id, l.line_no,
      list_filter(regexp_split_to_array(l.line, '[ \t]+'), lambda x: x <> '') AS toks
    FROM source_lines l JOIN source_files f USING (file_id)
    WHERE f.kind = 'token_cube'
  ), offsets AS (
    SELECT *, coalesce(sum(len(toks)) OVER (PARTITION BY file_id ORDER BY line_no
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start
    FROM rows
  ), tokens AS (
    SELECT model_id, (start + i - 1)::BIGINT AS pos, TRY_CAST(toks[i] AS DOUBLE) AS v
    FROM offsets, range(1, len(toks) + 1) t(i)
  )
  SELECT t.model_id, t.pos,
    (t.pos // (m.n_lat * m.n_lon))::INTEGER AS r_pos,
    ((t.pos // m.n_lon) % m.n_lat)::INTEGER AS lat_pos,
    (t.pos % m.n_lon)::INTEGER AS lon_pos,
    CASE WHEN isnan(t.v) THEN NULL ELSE t.v END AS value
  FROM tokens t JOIN earth_models m USING (model_id)
)
SELECT c.model_id, c.pos, c.lon_pos,
  ((c.lon_pos + m.n_lon // 2) % m.n_lon)::INTEGER AS lon_idx,
  -180 + (((c.lon_pos + m.n_lon // 2) % m.n_lon) + 0.5) * 360.0 / m.n_lon AS lon,
  c.value
FROM cube c JOIN earth_models m USING (model_id)
WHERE c.pos < m.n_r * m.n_lat * m.n_lon
