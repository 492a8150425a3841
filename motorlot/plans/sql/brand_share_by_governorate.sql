-- uses: clean
WITH g AS (SELECT governorate, brand, count(*) AS count FROM clean WHERE governorate <> '' GROUP BY governorate, brand),
t AS (SELECT governorate, count(*) AS total FROM clean WHERE governorate <> '' GROUP BY governorate)
SELECT g.governorate, g.brand, g.count, 100.0 * g.count / t.total AS share_pct, t.total
FROM g JOIN t ON g.governorate = t.governorate ORDER BY g.governorate, share_pct DESC, g.brand NULLS FIRST
