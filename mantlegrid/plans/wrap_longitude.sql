SELECT DISTINCT model_id, lon, lon - 360 * floor((lon + 180) / 360) AS lon_wrapped
FROM grid_cells
