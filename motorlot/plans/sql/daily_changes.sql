-- uses: staged
WITH cal AS (
  SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_day,
         lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_day
  FROM (SELECT DISTINCT snapshot_date FROM listing_snapshots)
), h AS (
  SELECT s.*, c.prev_day, c.next_day,
         lag(s.snapshot_date) OVER w AS seen_before, lead(s.snapshot_date) OVER w AS seen_after,
         lag(s.fingerprint) OVER w AS fp_before, lag(s.km) OVER w AS km_before
  FROM staged s JOIN cal c ON s.snapshot_date = c.snapshot_date
  WINDOW w AS (PARTITION BY s.car_id ORDER BY s.snapshot_date)
), per_day AS (
  SELECT snapshot_date, count(*) AS listed,
         count(CASE WHEN seen_before IS NULL THEN 1 END) AS new,
         count(CASE WHEN seen_before = prev_day AND fingerprint <> fp_before THEN 1 END) AS repriced,
         count(CASE WHEN seen_before = prev_day AND km IS DISTINCT FROM km_before THEN 1 END) AS km_changed
  FROM h GROUP BY snapshot_date
), gone AS (
  SELECT next_day AS snapshot_date, count(*) AS delisted FROM h
  WHERE next_day IS NOT NULL AND (seen_after IS NULL OR seen_after <> next_day) GROUP BY next_day
)
SELECT c.snapshot_date, coalesce(p.listed, 0) AS listed, coalesce(p.new, 0) AS new, coalesce(p.repriced, 0) AS repriced,
       coalesce(p.km_changed, 0) AS km_changed, coalesce(g.delisted, 0) AS delisted
FROM cal c LEFT JOIN per_day p ON c.snapshot_date = p.snapshot_date LEFT JOIN gone g ON c.snapshot_date = g.snapshot_date
