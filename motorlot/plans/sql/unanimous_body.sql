WITH o AS (
  SELECT snapshot_date, regexp_replace(brand, '^\s+|\s+$', '', 'g') AS brand,
         regexp_replace(model, '^\s+|\s+$', '', 'g') AS model, body
  FROM body_observations WHERE brand IS NOT NULL AND model IS NOT NULL
)
SELECT snapshot_date, brand, model, min(body) AS body, count(*) AS observations
FROM o GROUP BY 1, 2, 3 HAVING min(body) = max(body)
