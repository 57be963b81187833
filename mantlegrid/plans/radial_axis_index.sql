WITH depths AS (
  SELECT DISTINCT model_id, depth_km FROM grid_cells WHERE abs(lat) <= 90
)
SELECT model_id, depth_km, 6371000 - 1000 * depth_km AS r,
  (row_number() OVER (PARTITION BY model_id ORDER BY depth_km) - 1)::INTEGER AS depth_idx,
  (count(*) OVER (PARTITION BY model_id) - row_number() OVER (PARTITION BY model_id ORDER BY depth_km))::INTEGER AS r_idx
FROM depths
