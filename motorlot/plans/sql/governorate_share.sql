-- uses: clean
SELECT governorate, count, share_pct FROM (
  SELECT governorate, count(*) AS count, 100.0 * count(*) / (SELECT count(*) FROM clean) AS share_pct FROM clean GROUP BY governorate
) WHERE governorate <> '' ORDER BY share_pct DESC, governorate
