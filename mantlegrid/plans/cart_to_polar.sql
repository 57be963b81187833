SELECT point_id, sqrt(c1 * c1 + c2 * c2) AS rho,
  CASE WHEN in_degrees THEN degrees(atan2(c2, c1)) ELSE atan2(c2, c1) END AS phi
FROM points
WHERE lower(trim(coord_system)) = 'cartesian' AND c3 IS NULL
