SELECT DISTINCT model_id, depth_km,
  6371000 - 1000 * depth_km AS r,
  (6371000 - (6371000 - 1000 * depth_km)) / 1000 AS depth_back_km
FROM grid_cells
