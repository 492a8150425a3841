-- uses: range
ls AS (
  SELECT l.* FROM listing_snapshots l, rng WHERE l.snapshot_date >= rng.first_d AND l.snapshot_date <= rng.last_d
),
staged AS (
  SELECT snapshot_date, car_id,
         TRY_CAST(model_year AS SMALLINT) AS model_year, ad_date, transmission,
         CASE WHEN price IS NULL THEN NULL
              WHEN regexp_replace(price, '[^0-9]', '', 'g') = '' THEN 0
              ELSE TRY_CAST(regexp_replace(price, '[^0-9]', '', 'g') AS INTEGER) END AS price,
         fingerprint,
         CASE WHEN km IS NULL THEN NULL
              WHEN regexp_replace(km, '[^0-9]', '', 'g') = '' THEN 0
              ELSE TRY_CAST(regexp_replace(km, '[^0-9]', '', 'g') AS INTEGER) END AS km,
         color, fuel, city, brand, model,
         CASE WHEN class IS NULL OR class = '' THEN 'Basic' ELSE replace(class, 'None', 'Basic') END AS class
  FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_date, car_id
                                 ORDER BY ad_date DESC NULLS LAST, indx DESC) AS rn
    FROM ls WHERE car_id IS NOT NULL
  ) WHERE rn = 1
)
