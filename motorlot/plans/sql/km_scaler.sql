-- uses: split
SELECT count(km) AS n, quantile_cont(km, 0.25) AS q1, quantile_cont(km, 0.5) AS median, quantile_cont(km, 0.75) AS q3,
       CASE WHEN quantile_cont(km, 0.75) - quantile_cont(km, 0.25) = 0 THEN 1.0
            ELSE quantile_cont(km, 0.75) - quantile_cont(km, 0.25) END AS iqr
FROM train
