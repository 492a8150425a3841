-- uses: view
SELECT column_name, value, count FROM (
  SELECT 'city' AS column_name, city AS value, count(*) AS count, 0 AS part, count(*) AS k FROM lview GROUP BY city
  UNION ALL SELECT 'class', class, count(*), 1, -count(*) FROM lview GROUP BY class
  UNION ALL SELECT 'body', body, count(*), 2, -count(*) FROM lview GROUP BY body
) ORDER BY part, k, value NULLS FIRST
