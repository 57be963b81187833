SELECT point_id,
  sqrt(c1 * c1 + c2 * c2 + c3 * c3) AS r,
  CASE WHEN in_degrees THEN degrees(atan2(c2, c1)) ELSE atan2(c2, c1) END AS azimuth,
  CASE WHEN sqrt(c1 * c1 + c2 * c2 + c3 * c3) = 0 THEN NULL
       WHEN in_degrees THEN degrees(acos(greatest(-1.0, least(1.0, c3 / sqrt(c1 * c1 + c2 * c2 + c3 * c3)))))
       ELSE acos(greatest(-1.0, least(1.0, c3 / sqrt(c1 * c1 + c2 * c2 + c3 * c3)))) END AS pole
FROM points
WHERE lower(trim(coord_system)) = 'cartesian' AND c3 IS NOT NULL
