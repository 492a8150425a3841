-- uses: split
SELECT car_id, split FROM split
