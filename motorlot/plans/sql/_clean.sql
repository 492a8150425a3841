-- uses: view
clean AS (
  SELECT v.car_id, v.model_year, v.ad_date, v.transmission, v.price, v.km, v.color, v.fuel, v.city,
         v.model, v.brand, v.class,
         CASE WHEN cn IN ('', 'basic') THEN 'standard' ELSE cn END AS class_new,
         CASE v.body WHEN 'Sedan' THEN 'sedan' WHEN 'Minivan' THEN 'mini Vans' WHEN 'sports car' THEN 'sports'
                     ELSE v.body END AS body,
         coalesce(g.governorate, '') AS governorate,
         CAST(year((SELECT last_d FROM rng)) + 1 - v.model_year AS INTEGER) AS age
  FROM (
    SELECT *, lower(regexp_replace(
      replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(class,
        'Automtic', ''), 'Automatic', ''), 'automatic', ''), 'A/T', ''), 'F/O', 'full option'),
        'f/o', 'full option'), 'None', 'basic'), 'M/T', ''), ' /', ''), 'Manual', ''), 'manual', ''),
      '^\s+|\s+$', '', 'g')) AS cn
    FROM lview WHERE km > 0 AND price > 0 AND model_year > 1900
  ) v LEFT JOIN city_governorates g ON v.city = g.city
),
capped AS (SELECT * FROM clean WHERE price < 12000000),
modelled AS (SELECT * FROM capped WHERE NOT coalesce(model_year = 2024 AND km > 100, false))
