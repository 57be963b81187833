WITH depths AS (
  SELECT DISTINCT model_id, depth_km FROM grid_cells WHERE abs(lat) <= 90
), bounds AS (
  SELECT DISTINCT d.model_id, b.depth_km
  FROM (SELECT DISTINCT model_id FROM depths) d
  JOIN earth_models e USING (model_id)
  CROSS JOIN LATERAL (SELECT 0.0 AS depth_km UNION ALL SELECT e.cmb_depth_km) b
), axis AS (
  SELECT model_id, depth_km, false AS added FROM depths
  UNION ALL
  SELECT model_id, depth_km, true FROM bounds b
  WHERE NOT EXISTS (SELECT 1 FROM depths d WHERE d.model_id = b.model_id AND d.depth_km = b.depth_km)
)
SELECT model_id, depth_km, 6371000 - 1000 * depth_km AS r,
  (row_number() OVER (PARTITION BY model_id ORDER BY depth_km DESC) - 1)::INTEGER AS r_idx, added
FROM axis
