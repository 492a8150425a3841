-- uses: warehouse
lview AS (
  SELECT f.car_id, f.class_id, f.model_year, f.ad_date, f.transmission, f.price, f.fingerprint, f.km,
         f.color, f.fuel, f.city, c.model, c.brand, c.class, b.body
  FROM fact f JOIN classes c ON f.class_id = c.class_id
  JOIN bodies b ON c.brand = b.brand AND c.model = b.model
)
