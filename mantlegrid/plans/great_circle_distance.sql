WITH s AS (
  SELECT point_id, lower(trim(coord_system)) AS system,
    CASE WHEN lower(trim(coord_system)) = 'cartesian' THEN sqrt(c1 * c1 + c2 * c2 + c3 * c3) ELSE c1 END AS r,
    CASE WHEN lower(trim(coord_system)) = 'cartesian' THEN atan2(c2, c1)
         WHEN in_degrees THEN radians(c2) ELSE c2 END AS az,
    CASE WHEN lower(trim(coord_system)) = 'cartesian' THEN
           CASE WHEN sqrt(c1 * c1 + c2 * c2 + c3 * c3) = 0 THEN NULL
                ELSE acos(greatest(-1.0, least(1.0, c3 / sqrt(c1 * c1 + c2 * c2 + c3 * c3)))) END
         WHEN in_degrees THEN radians(c3) ELSE c3 END AS pole
  FROM points WHERE c3 IS NOT NULL
), j AS (
  SELECT p.pair_id, p.coordinate_system, p.sphere_radius, a.system AS sa, b.system AS sb,
    a.r AS ra, a.az AS aa, a.pole AS pa, b.az AS ab, b.pole AS pb,
    a.point_id AS ida, b.point_id AS idb
  FROM point_pairs p LEFT JOIN s a ON a.point_id = p.point_a LEFT JOIN s b ON b.point_id = p.point_b
), v AS (
  SELECT *, coalesce(coordinate_system IN ('spherical', 'cartesian') AND ida IS NOT NULL AND idb IS NOT NULL
    AND sa = coordinate_system AND sb = coordinate_system, false) AS valid
  FROM j
)
SELECT pair_id, valid,
  CASE WHEN valid AND pa IS NOT NULL AND pb IS NOT NULL AND aa IS NOT NULL AND ab IS NOT NULL THEN
    2 * CASE WHEN sphere_radius IS NULL OR sphere_radius = 0 THEN ra ELSE sphere_radius END
      * asin(sqrt(greatest(0.0, least(1.0, (1 - cos(pb - pa)) / 2 + sin(pa) * sin(pb) * ((1 - cos(ab - aa)) / 2)))))
  END AS distance
FROM v
