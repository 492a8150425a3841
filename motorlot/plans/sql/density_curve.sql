-- uses: series
WITH p AS (
  SELECT series, n, mn, (mx - mn) / 199 AS step, s * pow(n, -0.2) AS h FROM sstats WHERE n >= 2 AND s > 0
), grid AS (SELECT *, unnest(generate_series(0, 199)) AS point FROM p)
SELECT g.series, g.point, g.mn + g.point * g.step AS x,
       sum(exp(-pow((g.mn + g.point * g.step - x.v) / g.h, 2) / 2)) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM grid g JOIN series x ON g.series = x.series
GROUP BY g.series, g.point, g.mn, g.step, g.n, g.h ORDER BY g.series, g.point
