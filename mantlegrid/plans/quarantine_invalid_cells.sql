SELECT g.model_id, g.batch_id, g.loaded_at, g.depth_km, g.lat, g.lon,
  CASE
    WHEN e.model_id IS NULL THEN 'unknown_model'
    WHEN abs(g.lat) > 90 THEN 'lat_range'
    WHEN g.lon < -180 OR g.lon > 360 THEN 'lon_range'
    WHEN g.depth_km < 0 OR g.depth_km > 6371 THEN 'depth_range'
    WHEN coalesce(g.vpv = -99999.0, false) OR coalesce(g.vph = -99999.0, false) OR coalesce(g.vsv = -99999.0, false)
      OR coalesce(g.vsh = -99999.0, false) OR coalesce(g.rho = -99999.0, false) OR coalesce(g.eta = -99999.0, false)
      OR coalesce(g.dvp_pct = -99999.0, false) OR coalesce(g.dvs_pct = -99999.0, false) THEN 'fill_value'
    WHEN coalesce(g.vpv < 0, false) OR coalesce(g.vph < 0, false) OR coalesce(g.vsv < 0, false)
      OR coalesce(g.vsh < 0, false) OR coalesce(g.rho < 0, false) THEN 'negative_speed'
  END AS reason
FROM grid_cells g LEFT JOIN (SELECT DISTINCT model_id FROM earth_models) e USING (model_id)
WHERE reason IS NOT NULL
