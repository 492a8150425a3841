-- uses: staged
SELECT car_id, price, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen, count(*) AS days
FROM staged GROUP BY car_id, price
