SELECT * EXCLUDE (row_count) FROM (${dedup_listings})
