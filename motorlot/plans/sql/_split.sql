-- uses: clean
split AS (
  SELECT *, CASE WHEN ((CAST(car_id AS BIGINT) % 2147483648) * 0.6180339887498949 + 0.0) % 1.0 < 0.2
                 THEN 'test' ELSE 'train' END AS split
  FROM modelled
),
train AS (SELECT * FROM split WHERE split = 'train')
