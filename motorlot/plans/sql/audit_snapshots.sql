-- uses: staged
WITH landed AS (
  SELECT snapshot_date, car_id, brand, model,
         row_number() OVER (PARTITION BY snapshot_date, car_id ORDER BY ad_date DESC NULLS LAST, indx DESC) AS rn
  FROM listing_snapshots
)
SELECT l.snapshot_date,
       CASE WHEN l.rn > 1 THEN 'superseded'
            WHEN l.brand IS NULL OR l.model IS NULL THEN 'no_model'
            WHEN coalesce(s.price, 0) = 0 THEN 'no_price'
            WHEN coalesce(s.km, 0) = 0 THEN 'no_km'
            WHEN coalesce(s.model_year, 0) <= 1900 THEN 'no_year'
            ELSE 'usable' END AS status,
       count(*) AS count
FROM landed l JOIN staged s ON l.snapshot_date = s.snapshot_date AND l.car_id = s.car_id
GROUP BY 1, 2
