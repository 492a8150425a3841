-- uses: clean
WITH l AS (
  SELECT 'model_year' AS x_column, brand, CAST(model_year AS DOUBLE) AS x, CAST(price AS DOUBLE) AS y FROM modelled
  UNION ALL SELECT 'km', brand, CAST(km AS DOUBLE), CAST(price AS DOUBLE) FROM modelled
), g AS (
  SELECT x_column, brand, count(*) AS n, covar_samp(x, y) AS c, var_samp(x) AS vx, var_samp(y) AS vy
  FROM l WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY x_column, brand
  UNION ALL
  SELECT x_column, NULL, count(*), covar_samp(x, y), var_samp(x), var_samp(y)
  FROM l WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY x_column
)
SELECT x_column, brand, n,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN c / sqrt(vx * vy) END AS corr,
       CASE WHEN n >= 2 AND vx > 0 THEN c / vx END AS slope
FROM g
