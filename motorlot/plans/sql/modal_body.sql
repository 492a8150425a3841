WITH o AS (
  SELECT snapshot_date, regexp_replace(brand, '^\s+|\s+$', '', 'g') AS brand,
         regexp_replace(model, '^\s+|\s+$', '', 'g') AS model, body
  FROM body_observations WHERE brand IS NOT NULL AND model IS NOT NULL
), c AS (
  SELECT snapshot_date, brand, model, body, count(*) AS observations,
         max(count(*)) OVER (PARTITION BY snapshot_date, brand, model) AS top
  FROM o GROUP BY 1, 2, 3, 4
)
SELECT snapshot_date, brand, model, body, observations FROM c WHERE observations = top
