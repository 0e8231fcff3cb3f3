-- Each listing in each load is cleaned as if it were a listing of its own.
WITH loads AS MATERIALIZED (
    SELECT *, row_number() OVER () AS state
    FROM (SELECT DISTINCT listing_id, load_timestamp FROM main.raw_listings)
),
raw_listings AS MATERIALIZED (
    SELECT raw.* REPLACE (state AS listing_id)
    FROM main.raw_listings AS raw
    LEFT JOIN loads USING (listing_id, load_timestamp)
),
states AS (
    SELECT loads.listing_id, load_timestamp, struct_pack(*COLUMNS(cleaned.* EXCLUDE listing_id)) AS v
    FROM (${silver_listings}) AS cleaned
    JOIN loads ON state = cleaned.listing_id
),
starts AS (
    SELECT * FROM states
    QUALIFY v IS DISTINCT FROM lag(v) OVER (PARTITION BY listing_id ORDER BY load_timestamp)
)
SELECT
    listing_id,
    v.*,
    (row_number() OVER in_time)::INTEGER AS version_no,
    load_timestamp::TIMESTAMPTZ AS valid_from,
    (lead(load_timestamp) OVER in_time)::TIMESTAMPTZ AS valid_to
FROM starts
WINDOW in_time AS (PARTITION BY listing_id ORDER BY load_timestamp)
