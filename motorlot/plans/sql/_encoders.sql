-- uses: split
ranks AS (
  SELECT brand, avg(price) AS avg_price,
         CAST(row_number() OVER (ORDER BY avg(price), brand) - 1 AS INTEGER) AS brand_rank
  FROM train WHERE brand IS NOT NULL GROUP BY brand
),
vocab AS (
  SELECT dimension, value, CAST(row_number() OVER (PARTITION BY dimension ORDER BY value) - 1 AS INTEGER) AS slot
  FROM (SELECT DISTINCT 'model' AS dimension, model AS value FROM train
        UNION SELECT DISTINCT 'fuel', fuel FROM train) WHERE value IS NOT NULL
),
widths AS (
  SELECT count(*) FILTER (WHERE dimension = 'model') AS nm, count(*) FILTER (WHERE dimension = 'fuel') AS nf FROM vocab
),
scaler AS (
  SELECT quantile_cont(km, 0.5) AS med,
         CASE WHEN quantile_cont(km, 0.75) - quantile_cont(km, 0.25) = 0 THEN 1.0
              ELSE quantile_cont(km, 0.75) - quantile_cont(km, 0.25) END AS iqr
  FROM train
),
encoded AS (
  SELECT s.*, r.brand_rank, m.slot AS model_slot, f.slot AS fuel_slot
  FROM split s
  JOIN ranks r ON s.brand = r.brand
  JOIN vocab m ON m.dimension = 'model' AND s.model = m.value
  JOIN vocab f ON f.dimension = 'fuel' AND s.fuel = f.value
)
