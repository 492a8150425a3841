-- uses: clean
series AS (
  SELECT 'price_k_clean' AS series, price / 1000.0 AS v FROM clean WHERE price IS NOT NULL
  UNION ALL SELECT 'price_k_capped', price / 1000.0 FROM capped WHERE price IS NOT NULL
  UNION ALL SELECT 'model_year_capped', CAST(model_year AS DOUBLE) FROM capped WHERE model_year IS NOT NULL
  UNION ALL SELECT 'km_modelled', CAST(km AS DOUBLE) FROM modelled WHERE km IS NOT NULL
),
sstats AS (
  SELECT series, count(*) AS n, min(v) AS mn, max(v) AS mx, stddev_samp(v) AS s,
         quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
  FROM series GROUP BY series
)
