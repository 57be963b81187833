WITH u AS (
  SELECT section_id, res_deg,
    cos(radians(lat0)) * cos(radians(lon0)) * cos(radians(lat1)) * cos(radians(lon1))
    + cos(radians(lat0)) * sin(radians(lon0)) * cos(radians(lat1)) * sin(radians(lon1))
    + sin(radians(lat0)) * sin(radians(lat1)) AS dot
  FROM sections
)
SELECT section_id, degrees(acos(greatest(-1.0, least(1.0, dot)))) AS angle_deg,
  CASE WHEN res_deg > 0 THEN ceil(degrees(acos(greatest(-1.0, least(1.0, dot)))) / res_deg)::INTEGER END AS n_points
FROM u
