SELECT *, count(*) OVER (PARTITION BY listing_id) AS row_count
FROM raw_listings
WHERE listing_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY ${version_precedence}) = 1
