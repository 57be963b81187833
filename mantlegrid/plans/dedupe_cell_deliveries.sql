WITH per_row AS (
  SELECT *, count(*) AS n FROM grid_cells GROUP BY ALL
)
SELECT model_id, batch_id, sum(n)::BIGINT AS n_rows, count(*)::BIGINT AS n_distinct,
  (sum(n) - count(*))::BIGINT AS n_repeated
FROM per_row
GROUP BY model_id, batch_id
