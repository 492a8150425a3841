-- uses: clean
SELECT brand, count(brand) AS count, avg(price) AS avg_price FROM capped GROUP BY brand HAVING count(brand) > 20 ORDER BY avg_price DESC, brand
