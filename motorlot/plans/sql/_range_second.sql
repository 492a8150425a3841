-- provides: range
rng AS (
  SELECT min(snapshot_date) AS first_d,
         (SELECT min(snapshot_date) FROM listing_snapshots
          WHERE snapshot_date > (SELECT min(snapshot_date) FROM listing_snapshots)) AS last_d
  FROM listing_snapshots
)
