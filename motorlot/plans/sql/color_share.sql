-- uses: clean
WITH top AS (SELECT color, count(*) AS count FROM clean GROUP BY color ORDER BY count DESC, color NULLS FIRST LIMIT 10)
SELECT color, count, 100.0 * count / (SELECT sum(count) FROM top) AS share_pct FROM top ORDER BY count DESC, color NULLS FIRST
