-- uses: clean
WITH top AS (SELECT brand, count(*) AS count, avg(price) AS avg_price FROM modelled GROUP BY brand ORDER BY count DESC, brand LIMIT 20)
SELECT * FROM top ORDER BY avg_price, brand
