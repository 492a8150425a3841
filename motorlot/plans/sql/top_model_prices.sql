-- uses: clean
WITH top AS (SELECT brand, model, count(*) AS count, avg(price) AS avg_price FROM modelled GROUP BY brand, model ORDER BY count DESC, brand, model LIMIT 40)
SELECT * FROM top ORDER BY avg_price, brand, model
