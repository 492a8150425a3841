-- uses: encoders validated
WITH catalog_pairs AS (SELECT DISTINCT brand, model FROM train),
fuel_slots AS (SELECT value AS fuel, slot FROM vocab WHERE dimension = 'fuel'),
model_slots AS (SELECT value AS model, slot FROM vocab WHERE dimension = 'model'),
req_joined AS (
  SELECT v.*, p.brand IS NOT NULL AS known, f.fuel AS stored, f.slot AS fuel_slot, m.slot AS model_slot, r.brand_rank
  FROM vreq v
  LEFT JOIN catalog_pairs p ON v.brand = p.brand AND v.model = p.model
  LEFT JOIN fuel_slots f ON lower(v.fuel) = f.fuel OR (lower(v.fuel) = 'benzene' AND f.fuel = 'gas')
  LEFT JOIN model_slots m ON v.model = m.model
  LEFT JOIN ranks r ON v.brand = r.brand
),
req_final AS (
  SELECT *, CASE WHEN status <> 'ok' THEN status WHEN NOT known THEN 'unknown_model'
                 WHEN stored IS NULL THEN 'unknown_fuel' ELSE 'ok' END AS final_status
  FROM req_joined
)
SELECT request_id, final_status AS status,
       CASE WHEN final_status = 'ok' THEN list_concat(
         [CAST(year((SELECT last_d FROM rng)) + 1 - year_value AS DOUBLE),
          (km_value - sc.med) / sc.iqr,
          CASE WHEN lower(transmission) = 'automatic' THEN 1.0 ELSE 0.0 END,
          CASE WHEN lower(class) = 'standard' THEN 0.0 ELSE 1.0 END,
          CAST(brand_rank AS DOUBLE)],
         list_transform(range(w.nm), lambda i: CASE WHEN i = model_slot THEN 1.0 ELSE 0.0 END),
         list_transform(range(w.nf), lambda i: CASE WHEN i = fuel_slot THEN 1.0 ELSE 0.0 END)) END AS features
FROM req_final, scaler sc, widths w
