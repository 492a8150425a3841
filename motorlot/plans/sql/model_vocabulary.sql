-- uses: split
SELECT dimension, value, CAST(row_number() OVER (PARTITION BY dimension ORDER BY value) - 1 AS INTEGER) AS slot
FROM (SELECT DISTINCT 'model' AS dimension, model AS value FROM train
      UNION SELECT DISTINCT 'fuel', fuel FROM train) WHERE value IS NOT NULL
