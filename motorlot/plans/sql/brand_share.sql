-- uses: clean
SELECT brand, count(*) AS count, 100.0 * count(*) / (SELECT count(*) FROM clean) AS share_pct
FROM clean GROUP BY brand ORDER BY count DESC, brand ASC LIMIT 15
