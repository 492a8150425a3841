-- uses: clean
SELECT car_id, brand, model, price, model_year, km FROM clean WHERE price > 12000000
