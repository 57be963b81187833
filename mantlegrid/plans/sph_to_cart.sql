WITH p AS (
  SELECT point_id, c1 AS r,
    CASE WHEN in_degrees THEN radians(c2) ELSE c2 END AS az,
    CASE WHEN in_degrees THEN radians(c3) ELSE c3 END AS pole
  FROM points WHERE lower(trim(coord_system)) = 'spherical' AND c3 IS NOT NULL
)
SELECT point_id, r * cos(az) * sin(pole) AS x, r * sin(az) * sin(pole) AS y, r * cos(pole) AS z FROM p
