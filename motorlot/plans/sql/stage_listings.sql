-- uses: staged
SELECT snapshot_date, car_id, model_year, ad_date, transmission, price, fingerprint, km, color, fuel, city FROM staged
