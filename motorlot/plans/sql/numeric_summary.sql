-- uses: clean
SELECT 'price' AS column_name, count(price) AS count, avg(price) AS mean,
       CASE WHEN count(price) >= 2 THEN stddev_samp(price) END AS stddev, min(price) AS min,
       CAST(quantile_disc(price, 0.25) AS INTEGER) AS q1, CAST(quantile_disc(price, 0.5) AS INTEGER) AS median,
       CAST(quantile_disc(price, 0.75) AS INTEGER) AS q3, max(price) AS max
FROM clean
UNION ALL
SELECT 'km', count(km), avg(km), CASE WHEN count(km) >= 2 THEN stddev_samp(km) END, min(km),
       CAST(quantile_disc(km, 0.25) AS INTEGER), CAST(quantile_disc(km, 0.5) AS INTEGER),
       CAST(quantile_disc(km, 0.75) AS INTEGER), max(km)
FROM modelled
