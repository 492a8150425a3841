req_stripped AS (
  SELECT request_id, requested_at,
         regexp_replace(brand, '^\s+|\s+$', '', 'g') AS brand, regexp_replace(model, '^\s+|\s+$', '', 'g') AS model,
         regexp_replace(year, '^\s+|\s+$', '', 'g') AS year, regexp_replace(km, '^\s+|\s+$', '', 'g') AS km,
         regexp_replace(transmission, '^\s+|\s+$', '', 'g') AS transmission,
         regexp_replace(fuel, '^\s+|\s+$', '', 'g') AS fuel, regexp_replace(class, '^\s+|\s+$', '', 'g') AS class
  FROM price_requests
),
req_status AS (
  SELECT *,
    CASE WHEN coalesce(brand, '') = '' OR coalesce(model, '') = '' OR coalesce(year, '') = '' OR coalesce(km, '') = ''
              OR coalesce(transmission, '') = '' OR coalesce(fuel, '') = '' OR coalesce(class, '') = '' THEN 'missing'
         WHEN NOT regexp_full_match(km, '-?[0-9]+') THEN 'bad_km'
         WHEN NOT coalesce(TRY_CAST(km AS BIGINT) BETWEEN 0 AND 999999, false) THEN 'km_out_of_range'
         WHEN NOT regexp_full_match(year, '[0-9]+') THEN 'bad_year'
         WHEN NOT coalesce(TRY_CAST(year AS BIGINT) BETWEEN 1920 AND year(requested_at) + 1, false) THEN 'year_out_of_range'
         ELSE 'ok' END AS status
  FROM req_stripped
),
vreq AS (
  SELECT *, CASE WHEN status = 'ok' THEN CAST(km AS INTEGER) END AS km_value,
            CASE WHEN status = 'ok' THEN CAST(year AS INTEGER) END AS year_value
  FROM req_status
)
