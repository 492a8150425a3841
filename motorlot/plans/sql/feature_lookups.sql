-- uses: encoders
SELECT car_id, brand, model, price, class_new, brand_rank, model_slot FROM encoded WHERE split = 'train'
