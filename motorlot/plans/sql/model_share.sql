-- uses: clean
SELECT brand, model, count(*) AS count, 100.0 * count(*) / (SELECT count(*) FROM clean) AS share_pct
FROM clean GROUP BY brand, model ORDER BY count DESC, brand, model LIMIT 15
