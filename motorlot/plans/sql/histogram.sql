-- uses: series
WITH b AS (
  SELECT *, CASE WHEN h = 0 OR mx - mn = 0 THEN 1 ELSE least(50, CAST(ceil((mx - mn) / h) AS INTEGER)) END AS nb
  FROM (SELECT *, 2 * (q3 - q1) * pow(n, -1.0 / 3) AS h FROM sstats)
), bw AS (SELECT *, (mx - mn) / nb AS w FROM b),
grid AS (SELECT series, n, mn, w, nb, unnest(generate_series(1, nb)) AS bin FROM bw),
assigned AS (
  SELECT x.series, CASE WHEN w = 0 THEN 1 ELSE least(greatest(CAST(floor((v - mn) / w) AS INTEGER) + 1, 1), nb) END AS bin
  FROM series x JOIN bw ON x.series = bw.series
)
SELECT g.series, g.bin, mn + (g.bin - 1) * w AS lo, mn + g.bin * w AS hi, coalesce(c.cnt, 0) AS count,
       CASE WHEN w = 0 THEN NULL ELSE coalesce(c.cnt, 0) / (n * w) END AS density
FROM grid g LEFT JOIN (SELECT series, bin, count(*) AS cnt FROM assigned GROUP BY 1, 2) c
  ON g.series = c.series AND g.bin = c.bin
ORDER BY g.series, g.bin
