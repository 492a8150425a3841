-- uses: clean
SELECT 'fuel' AS dimension, fuel AS value, count(*) AS count FROM clean GROUP BY fuel
UNION ALL
SELECT 'transmission', CASE WHEN transmission THEN 'Automatic' WHEN NOT transmission THEN 'Manual' END, count(*)
FROM clean GROUP BY 2
UNION ALL
SELECT 'body', body, count(*) FROM clean GROUP BY body
