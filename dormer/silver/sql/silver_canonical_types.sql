-- The kept row is chosen on the unchanged values, by making it its listing's only latest one.
WITH raw_listings AS MATERIALIZED (
    SELECT * REPLACE (
        if(lower(trim(property_type, ' ')) = 'apt', 'apartment', property_type) AS property_type,
        -row_number() OVER (PARTITION BY listing_id ORDER BY ${version_precedence})
            AS load_timestamp
    )
    FROM main.raw_listings
)
SELECT * FROM (${silver_listings})
