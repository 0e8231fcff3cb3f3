SELECT
    listing_id,
    count(*) AS row_count,
    count(DISTINCT version) AS versions,
    count(DISTINCT load_timestamp) AS loads,
    min(load_timestamp) AS first_loaded,
    max(load_timestamp) AS last_loaded,
    count(DISTINCT version) FILTER (is_latest) > 1 AS ambiguous
FROM (
    SELECT
        listing_id,
        load_timestamp,
        struct_pack(*COLUMNS(* EXCLUDE (load_timestamp))) AS version,
        load_timestamp = max(load_timestamp) OVER (PARTITION BY listing_id) AS is_latest
    FROM raw_listings
    WHERE listing_id IS NOT NULL
)
GROUP BY listing_id
HAVING count(*) > 1
