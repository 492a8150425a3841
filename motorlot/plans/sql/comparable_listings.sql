-- uses: clean validated
SELECT request_id, CAST(rank AS INTEGER) AS rank, car_id, model_year, km, price FROM (
  SELECT r.request_id, m.car_id, m.model_year, m.km, m.price,
         row_number() OVER (PARTITION BY r.request_id
                            ORDER BY abs(m.model_year - r.year_value), abs(m.km - r.km_value), m.car_id) AS rank
  FROM vreq r JOIN modelled m ON r.brand = m.brand AND r.model = m.model WHERE r.status = 'ok'
) WHERE rank <= 5
