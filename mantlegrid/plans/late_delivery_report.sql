WITH starts AS (
  SELECT batch_id, min(loaded_at) AS start FROM grid_cells GROUP BY batch_id
)
SELECT g.model_id, g.batch_id, count(*)::BIGINT AS n_rows,
  sum(CASE WHEN g.loaded_at > s.start + INTERVAL 1 DAY THEN 1 ELSE 0 END)::BIGINT AS n_late,
  floor(epoch_us(max(g.loaded_at) - s.start) / 1000000)::BIGINT AS max_delay_s
FROM grid_cells g JOIN starts s USING (batch_id)
GROUP BY g.model_id, g.batch_id, s.start
