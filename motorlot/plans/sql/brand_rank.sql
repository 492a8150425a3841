-- uses: split
SELECT brand, avg(price) AS avg_price, CAST(row_number() OVER (ORDER BY avg(price), brand) - 1 AS INTEGER) AS brand_rank
FROM train WHERE brand IS NOT NULL GROUP BY brand
