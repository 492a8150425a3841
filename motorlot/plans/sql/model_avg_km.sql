-- uses: clean
SELECT brand, model, count(*) AS count, avg(km) AS avg_km FROM clean GROUP BY brand, model
HAVING count(*) > 40 ORDER BY avg_km DESC, brand, model LIMIT 30
