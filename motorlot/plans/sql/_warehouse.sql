-- uses: staged
trim_first AS (
  SELECT brand, model,
         CASE WHEN class IS NULL OR class = '' THEN 'Basic' ELSE replace(class, 'None', 'Basic') END AS class,
         min(snapshot_date) AS fd
  FROM ls WHERE brand IS NOT NULL AND model IS NOT NULL
  GROUP BY 1, 2, 3
),
classes AS (
  SELECT CAST(row_number() OVER (ORDER BY fd, brand, model, class) - 1 AS INTEGER) AS class_id, class, brand, model
  FROM trim_first
),
obs AS (
  SELECT snapshot_date,
         regexp_replace(brand, '^\s+|\s+$', '', 'g') AS brand,
         regexp_replace(model, '^\s+|\s+$', '', 'g') AS model, body
  FROM body_observations, rng
  WHERE brand IS NOT NULL AND model IS NOT NULL AND snapshot_date >= first_d AND snapshot_date <= last_d
),
pairs AS (
  SELECT brand, model, min(snapshot_date) AS fd FROM ls GROUP BY brand, model
),
day_one AS (
  SELECT brand, model, min(body) AS body FROM (
    SELECT brand, model, body, count(*) AS c, max(count(*)) OVER (PARTITION BY brand, model) AS mc
    FROM obs, rng WHERE snapshot_date = first_d GROUP BY brand, model, body
  ) WHERE c = mc GROUP BY brand, model
),
agreed AS (
  SELECT snapshot_date, brand, model, min(body) AS body
  FROM obs, rng WHERE snapshot_date > first_d
  GROUP BY snapshot_date, brand, model HAVING min(body) = max(body)
),
later AS (
  SELECT brand, model, body FROM (
    SELECT p.brand, p.model, a.body,
           row_number() OVER (PARTITION BY p.brand, p.model ORDER BY a.snapshot_date) AS rn
    FROM pairs p JOIN agreed a ON p.brand = a.brand AND p.model = a.model
    WHERE a.snapshot_date >= p.fd
  ) WHERE rn = 1
),
bodies AS (
  SELECT p.brand, p.model,
         CASE WHEN p.fd = (SELECT first_d FROM rng) THEN coalesce(d.body, l.body) ELSE l.body END AS body
  FROM pairs p
  LEFT JOIN day_one d ON p.brand = d.brand AND p.model = d.model
  LEFT JOIN later l ON p.brand = l.brand AND p.model = l.model
),
st AS (
  SELECT s.*, c.class_id,
         first_value(s.snapshot_date) OVER (PARTITION BY s.car_id ORDER BY s.snapshot_date) AS d0,
         first_value(s.fingerprint) OVER (PARTITION BY s.car_id ORDER BY s.snapshot_date) AS fp0
  FROM staged s LEFT JOIN classes c ON s.brand = c.brand AND s.model = c.model AND s.class = c.class
),
price_hist AS (
  SELECT *, lag(fingerprint) OVER (PARTITION BY car_id ORDER BY snapshot_date) AS prev_fp
  FROM st WHERE snapshot_date = d0 OR (fp0 IS NOT NULL AND fingerprint IS NOT NULL)
),
last_price AS (
  SELECT car_id, price, fingerprint, ad_date FROM (
    SELECT *, row_number() OVER (PARTITION BY car_id ORDER BY snapshot_date DESC) AS rn
    FROM price_hist WHERE snapshot_date = d0 OR fingerprint <> prev_fp
  ) WHERE rn = 1
),
last_class AS (
  SELECT car_id, class_id FROM (
    SELECT car_id, class_id, row_number() OVER (PARTITION BY car_id ORDER BY snapshot_date DESC) AS rn
    FROM st WHERE class_id IS NOT NULL
  ) WHERE rn = 1
),
fact AS (
  SELECT f.car_id, k.class_id, f.model_year, p.ad_date, f.transmission, p.price, p.fingerprint,
         f.km, f.color, f.fuel, f.city
  FROM st f
  JOIN last_price p ON f.car_id = p.car_id
  LEFT JOIN last_class k ON f.car_id = k.car_id
  WHERE f.snapshot_date = f.d0
)
