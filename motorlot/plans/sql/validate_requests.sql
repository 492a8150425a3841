-- uses: validated
SELECT request_id, status, km_value, year_value FROM vreq
