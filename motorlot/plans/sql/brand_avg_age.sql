-- uses: clean
SELECT brand, count(*) AS count, avg(age) AS avg_age FROM clean GROUP BY brand HAVING count(*) > 50 ORDER BY avg_age, brand
