SELECT indx, nullif(car_id, '') AS car_id, nullif(title, '') AS title, model_year, ad_date,
       transmission, nullif(price, '') AS price, nullif(fingerprint, '') AS fingerprint, nullif(fuel, '') AS fuel,
       nullif(brand, '') AS brand, nullif(model, '') AS model, nullif(color, '') AS color, nullif(class, '') AS class,
       nullif(km, '') AS km, nullif(city, '') AS city
FROM listing_snapshots
WHERE snapshot_date = (SELECT min(snapshot_date) FROM listing_snapshots
                       WHERE snapshot_date > (SELECT min(snapshot_date) FROM listing_snapshots))
