SELECT DISTINCT snapshot_date, brand, model FROM listing_snapshots
