-- uses: clean
SELECT brand, count(*) AS count, avg(km) AS avg_km FROM clean GROUP BY brand HAVING count(*) > 50 ORDER BY avg_km, brand
