-- uses: clean
SELECT brand, model, count(*) AS count, avg(price) AS avg_price FROM modelled GROUP BY brand, model
