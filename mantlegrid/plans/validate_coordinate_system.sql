SELECT point_id, coord_system,
  CASE WHEN lower(trim(coord_system)) IN ('cartesian', 'spherical', 'geographic') THEN lower(trim(coord_system)) END AS normalized
FROM points
WHERE coord_system NOT IN ('cartesian', 'spherical', 'geographic')
