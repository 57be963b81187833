WITH cleaned AS (
  SELECT model_id, depth_km, lat, lon, batch_id, loaded_at,
    CASE WHEN isnan(vpv) OR vpv = -99999.0 THEN NULL ELSE vpv END AS vpv,
    CASE WHEN isnan(vph) OR vph = -99999.0 THEN NULL ELSE vph END AS vph,
    CASE WHEN isnan(vsv) OR vsv = -99999.0 THEN NULL ELSE vsv END AS vsv,
    CASE WHEN isnan(vsh) OR vsh = -99999.0 THEN NULL ELSE vsh END AS vsh,
    CASE WHEN isnan(rho) OR rho = -99999.0 THEN NULL ELSE rho END AS rho,
    CASE WHEN isnan(eta) OR eta = -99999.0 THEN NULL ELSE eta END AS eta,
    CASE WHEN isnan(dvp_pct) OR dvp_pct = -99999.0 THEN NULL ELSE dvp_pct END AS dvp_pct,
    CASE WHEN isnan(dvs_pct) OR dvs_pct = -99999.0 THEN NULL ELSE dvs_pct END AS dvs_pct
  FROM grid_cells
  WHERE abs(lat) <= 90 AND lon >= -180 AND lon <= 360
), ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY model_id, depth_km, lat, lon ORDER BY loaded_at DESC, batch_id DESC,
      vpv DESC NULLS LAST, vph DESC NULLS LAST, vsv DESC NULLS LAST, vsh DESC NULLS LAST,
      rho DESC NULLS LAST, eta DESC NULLS LAST, dvp_pct DESC NULLS LAST, dvs_pct DESC NULLS LAST) AS rn,
    count(*) OVER (PARTITION BY model_id, depth_km, lat, lon) AS n_deliveries,
    min(batch_id) OVER (PARTITION BY model_id, depth_km, lat, lon)
      <> max(batch_id) OVER (PARTITION BY model_id, depth_km, lat, lon) AS revised
  FROM cleaned
), merged AS (
  SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
)
, grid AS (
  SELECT depth_km, lat, lon, vsv, vsh FROM merged WHERE model_id = 1 AND lon <> 180
), depths AS (SELECT DISTINCT depth_km FROM grid),
lat_idx AS (SELECT a, row_number() OVER (ORDER BY a) - 1 AS i, count(*) OVER () AS n FROM (SELECT DISTINCT lat AS a FROM grid)),
lon_idx AS (SELECT a, row_number() OVER (ORDER BY a) - 1 AS i, count(*) OVER () AS n FROM (SELECT DISTINCT lon AS a FROM grid)),
pts AS (
  SELECT point_id, (lo + 180) - 360 * floor((lo + 180) / 360) - 180 AS lon, la AS lat
  FROM (
    SELECT point_id,
      CASE WHEN in_degrees THEN c1 ELSE degrees(c1) END AS lo,
      CASE WHEN in_degrees THEN c2 ELSE degrees(c2) END AS la
    FROM points
    WHERE lower(trim(coord_system)) = 'geographic' AND c3 IS NULL
  )
), br AS (
  SELECT p.point_id, p.lon, p.lat,
    (SELECT least(greatest(count(*) FILTER (WHERE a <= p.lat) - 1, 0), max(n) - 2) FROM lat_idx) AS ja,
    (SELECT least(greatest(count(*) FILTER (WHERE a <= p.lon) - 1, 0), max(n) - 2) FROM lon_idx) AS jo
  FROM pts p
), ends AS (
  SELECT b.*, a0.a AS la0, a1.a AS la1, o0.a AS lo0, o1.a AS lo1
  FROM br b
  JOIN lat_idx a0 ON a0.i = b.ja JOIN lat_idx a1 ON a1.i = b.ja + 1
  JOIN lon_idx o0 ON o0.i = b.jo JOIN lon_idx o1 ON o1.i = b.jo + 1
), corners AS (
  SELECT e.point_id, e.lon, e.lat, d.depth_km,
    CASE WHEN c.da = 0 THEN 1 - (e.lat - e.la0) / (e.la1 - e.la0) ELSE (e.lat - e.la0) / (e.la1 - e.la0) END
    * CASE WHEN c.do_ = 0 THEN 1 - (e.lon - e.lo0) / (e.lo1 - e.lo0) ELSE (e.lon - e.lo0) / (e.lo1 - e.lo0) END AS w,
    CASE WHEN c.da = 0 THEN e.la0 ELSE e.la1 END AS clat,
    CASE WHEN c.do_ = 0 THEN e.lo0 ELSE e.lo1 END AS clon
  FROM ends e, depths d, (SELECT * FROM (VALUES (0), (1)) b(da), (VALUES (0), (1)) x(do_)) c
)
SELECT c.point_id, c.depth_km, c.lon, c.lat,
  CASE WHEN count(g.vsv) = 4 THEN sum(c.w * g.vsv) END AS vsv,
  CASE WHEN count(g.vsh) = 4 THEN sum(c.w * g.vsh) END AS vsh
FROM corners c LEFT JOIN grid g ON g.depth_km = c.depth_km AND g.lat = c.clat AND g.lon = c.clon
GROUP BY c.point_id, c.depth_km, c.lon, c.lat
