-- uses: view
SELECT brand, model, count(*) AS count FROM lview GROUP BY brand, model ORDER BY model NULLS FIRST, brand NULLS FIRST
