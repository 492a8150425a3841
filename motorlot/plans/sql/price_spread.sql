-- uses: clean
WITH v AS (
  SELECT DISTINCT * FROM (
    SELECT 'transmission' AS by_column, CASE WHEN transmission THEN 'Automatic' WHEN NOT transmission THEN 'Manual' END AS group_value, price AS v FROM capped
    UNION ALL SELECT 'body', body, price FROM capped
    UNION ALL SELECT 'fuel', fuel, price FROM capped
  ) WHERE v IS NOT NULL
), q AS (
  SELECT by_column, group_value, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
         quantile_cont(v, 0.75) AS q3
  FROM v GROUP BY by_column, group_value
)
SELECT q.by_column, q.group_value, q.n, q.q1, q.median, q.q3,
       CAST(min(CASE WHEN v >= q1 - 1.5 * (q3 - q1) THEN v END) AS DOUBLE) AS lo,
       CAST(max(CASE WHEN v <= q3 + 1.5 * (q3 - q1) THEN v END) AS DOUBLE) AS hi,
       count(CASE WHEN v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1) THEN 1 END) AS n_outliers
FROM v JOIN q ON v.by_column = q.by_column AND v.group_value IS NOT DISTINCT FROM q.group_value
GROUP BY q.by_column, q.group_value, q.n, q.q1, q.median, q.q3
