WITH base AS (
  SELECT model_id, vpv, vph, vsv, vsh, rho, eta, dvp_pct, dvs_pct FROM grid_cells
), long AS (
  SELECT * FROM base UNPIVOT INCLUDE NULLS (value FOR variable IN (vpv, vph, vsv, vsh, rho, eta, dvp_pct, dvs_pct))
)
SELECT model_id, variable,
  sum(CASE WHEN isnan(value) THEN 1 ELSE 0 END)::BIGINT AS n_nan,
  sum(CASE WHEN value = -99999.0 THEN 1 ELSE 0 END)::BIGINT AS n_fill,
  sum(CASE WHEN value IS NULL THEN 1 ELSE 0 END)::BIGINT AS n_null,
  sum(CASE WHEN value IS NOT NULL AND NOT isnan(value) AND value <> -99999.0 THEN 1 ELSE 0 END)::BIGINT AS n_ok
FROM long
GROUP BY model_id, variable
HAVING count(value) > 0
