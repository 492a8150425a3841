-- uses: series
SELECT s.series, s.n, s.q1, s.median, s.q3,
       min(CASE WHEN v >= q1 - 1.5 * (q3 - q1) THEN v END) AS lo,
       max(CASE WHEN v <= q3 + 1.5 * (q3 - q1) THEN v END) AS hi,
       count(CASE WHEN v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1) THEN 1 END) AS n_outliers
FROM series x JOIN sstats s ON x.series = s.series
GROUP BY s.series, s.n, s.q1, s.median, s.q3
