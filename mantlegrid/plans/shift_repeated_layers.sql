WITH radii AS (
  WITH rows AS (
    SELECT f.model_id, TRY_CAST(string_split(f.file_name, '.')[4] AS INTEGER) AS layer,
      TRY_CAST(list_filter(regexp_split_to_array(l.line, '[ \t]+'), lambda x: x <> '')[1] AS DOUBLE) AS r_km
    FROM source_lines l JOIN source_files f USING (file_id)
    WHERE f.kind = 'layer'
  )
  SELECT model_id, layer, count(*)::BIGINT AS n_rows,
    round(avg(CASE WHEN isnan(r_km) THEN NULL ELSE r_km END), 9) AS mean_r_km,
    min(CASE WHEN isnan(r_km) THEN NULL ELSE r_km END) AS min_r_km,
    max(CASE WHEN isnan(r_km) THEN NULL ELSE r_km END) AS max_r_km
  FROM rows
  GROUP BY model_id, layer
), flagged AS (
  SELECT *, CASE WHEN mean_r_km IS NOT DISTINCT FROM lag(mean_r_km) OVER (PARTITION BY model_id ORDER BY layer)
    THEN 0 ELSE 1 END AS starts
  FROM radii
), runs AS (
  SELECT *, sum(starts) OVER (PARTITION BY model_id ORDER BY layer) AS run FROM flagged
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY model_id, run ORDER BY layer) - 1 AS k FROM runs
)
SELECT model_id, layer, mean_r_km, 100.0 * k AS shift_m, 1000 * mean_r_km + 100.0 * k AS radius_m
FROM ranked
