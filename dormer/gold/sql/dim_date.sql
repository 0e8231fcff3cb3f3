SELECT
    rank() OVER (ORDER BY listing_date) AS date_key,
    listing_date,
    COLUMNS(* EXCLUDE (listing_date))::INTEGER
FROM (
    SELECT DISTINCT
        listing_date,
        unnest(date_part(['year', 'month', 'day', 'quarter'], listing_date))
    FROM silver_archive
    WHERE listing_date IS NOT NULL
)
