-- uses: clean
SELECT car_id, brand, model_year, km, price FROM modelled
