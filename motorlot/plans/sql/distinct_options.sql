-- uses: clean
SELECT DISTINCT dimension, value FROM (
  SELECT 'brand' AS dimension, brand AS value FROM modelled
  UNION ALL SELECT 'fuel', CASE WHEN fuel = 'gas' THEN 'benzene' ELSE fuel END FROM modelled
) WHERE value IS NOT NULL ORDER BY dimension, value
