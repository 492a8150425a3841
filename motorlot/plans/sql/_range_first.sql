-- provides: range
rng AS (
  SELECT min(snapshot_date) AS first_d, min(snapshot_date) AS last_d FROM listing_snapshots
)
