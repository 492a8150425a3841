-- uses: view
WITH seen AS (
  SELECT car_id, min(snapshot_date) AS first, max(snapshot_date) AS last FROM listing_snapshots GROUP BY car_id
), cars AS (
  SELECT v.brand, CAST(s.last - s.first + 1 AS INTEGER) AS days, s.last < (SELECT last_d FROM rng) AS left_market
  FROM seen s JOIN lview v ON s.car_id = v.car_id WHERE s.first > (SELECT first_d FROM rng)
), points AS (
  SELECT brand, days, count(*) AS gone FROM cars WHERE left_market GROUP BY brand, days
), risk AS (
  SELECT p.*, (SELECT count(*) FROM cars c WHERE c.brand = p.brand AND c.days >= p.days) AS at_risk FROM points p
)
SELECT brand, days, at_risk, gone,
       product(1 - gone / at_risk) OVER (PARTITION BY brand ORDER BY days) AS still_listed
FROM risk
