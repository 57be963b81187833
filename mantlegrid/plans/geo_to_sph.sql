WITH p AS (
  SELECT point_id, in_degrees,
    CASE WHEN c3 IS NOT NULL THEN c1 END AS r,
    CASE WHEN c3 IS NOT NULL THEN c2 ELSE c1 END AS lon,
    CASE WHEN c3 IS NOT NULL THEN c3 ELSE c2 END AS lat
  FROM points WHERE lower(trim(coord_system)) = 'geographic'
)
SELECT point_id, r,
  CASE WHEN in_degrees THEN radians(lon) ELSE lon END AS azimuth,
  pi() / 2 - CASE WHEN in_degrees THEN radians(lat) ELSE lat END AS pole
FROM p
