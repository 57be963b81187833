SELECT section_id, i::INTEGER AS i,
  r_top_km + i * CASE WHEN n_radii = 1 THEN 0.0 ELSE (r_bottom_km - r_top_km) / (n_radii - 1) END AS r_km,
  1000 * (r_top_km + i * CASE WHEN n_radii = 1 THEN 0.0 ELSE (r_bottom_km - r_top_km) / (n_radii - 1) END) AS r
FROM sections, range(n_radii) AS t(i)
WHERE n_radii >= 1
