-- uses: view
WITH cal AS (
  SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS day_before
  FROM (SELECT DISTINCT snapshot_date FROM listing_snapshots)
), priced AS (
  SELECT s.snapshot_date, s.car_id, s.price, v.brand
  FROM staged s JOIN lview v ON s.car_id = v.car_id WHERE s.price > 0 AND s.price < 12000000
), changes AS (
  SELECT a.snapshot_date, a.brand, ln(a.price / b.price) AS change
  FROM priced a JOIN cal c ON a.snapshot_date = c.snapshot_date
  JOIN priced b ON a.car_id = b.car_id AND b.snapshot_date = c.day_before
), daily AS (
  SELECT snapshot_date, brand, count(*) AS n, avg(change) AS step FROM changes GROUP BY snapshot_date, brand
  UNION ALL SELECT snapshot_date, NULL, count(*), avg(change) FROM changes GROUP BY snapshot_date
), grid AS (
  SELECT c.snapshot_date, b.brand FROM cal c, (SELECT DISTINCT brand FROM priced UNION ALL SELECT NULL) b
)
SELECT g.snapshot_date, g.brand, coalesce(d.n, 0) AS n_matched,
       100 * exp(sum(coalesce(d.step, 0)) OVER (PARTITION BY g.brand ORDER BY g.snapshot_date)) AS price_index
FROM grid g LEFT JOIN daily d ON g.snapshot_date = d.snapshot_date AND g.brand IS NOT DISTINCT FROM d.brand
