-- uses: encoders
SELECT e.car_id, e.split, ln(1 + e.price) AS label,
       list_concat(
         [CAST(year((SELECT last_d FROM rng)) + 1 - e.model_year AS DOUBLE),
          (e.km - sc.med) / sc.iqr,
          CASE WHEN e.transmission THEN 1.0 ELSE 0.0 END,
          CASE WHEN e.class_new = 'standard' THEN 0.0 ELSE 1.0 END,
          CAST(e.brand_rank AS DOUBLE)],
         list_transform(range(w.nm), lambda i: CASE WHEN i = e.model_slot THEN 1.0 ELSE 0.0 END),
         list_transform(range(w.nf), lambda i: CASE WHEN i = e.fuel_slot THEN 1.0 ELSE 0.0 END)
       ) AS features
FROM encoded e, scaler sc, widths w
