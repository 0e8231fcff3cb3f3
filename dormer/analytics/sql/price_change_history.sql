SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY changed_at)::INTEGER AS change_no
FROM (
    SELECT
        listing_id,
        load_timestamp AS changed_at,
        lag(load_timestamp) OVER in_time AS previous_at,
        lag(min(given_price)) OVER in_time AS old_price,
        min(given_price) AS new_price
    FROM (${readings})
    WHERE listing_id IS NOT NULL AND given_price IS NOT NULL
    GROUP BY listing_id, load_timestamp
    WINDOW in_time AS (PARTITION BY listing_id ORDER BY load_timestamp)
)
WHERE old_price != new_price
