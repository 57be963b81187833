WITH p AS (
  SELECT point_id, in_degrees,
    CASE WHEN c3 IS NOT NULL THEN c1 END AS r,
    CASE WHEN c3 IS NOT NULL THEN c2 ELSE c1 END AS az,
    CASE WHEN c3 IS NOT NULL THEN c3 ELSE c2 END AS pole
  FROM points WHERE lower(trim(coord_system)) = 'spherical'
)
SELECT point_id, r,
  CASE WHEN in_degrees THEN az ELSE degrees(az) END AS lon,
  90 - CASE WHEN in_degrees THEN pole ELSE degrees(pole) END AS lat
FROM p
