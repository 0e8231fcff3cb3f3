WITH properties AS (
    FROM mart_property
    UNION ALL
    SELECT
        (SELECT coalesce(max(property_key), 0) FROM mart_property) + rank() OVER (ORDER BY lacking),
        *
    FROM (
        SELECT * EXCLUDE (property_key) FROM (${dim_property})
        EXCEPT
        SELECT * EXCLUDE (property_key) FROM mart_property
    ) AS lacking
),
dates AS (
    SELECT date_key, listing_date FROM mart_date
    UNION ALL
    SELECT
        (SELECT coalesce(max(date_key), 0) FROM mart_date) + rank() OVER (ORDER BY listing_date),
        listing_date
    FROM (SELECT listing_date FROM (${dim_date}) EXCEPT SELECT listing_date FROM mart_date)
)
SELECT * REPLACE (2024 - year_built AS property_age)
FROM mart_fact ANTI JOIN silver_archive USING (listing_id)
UNION ALL
SELECT
    listing_id, date_key, location_key, property_key, surface_m2, num_rooms, num_bathrooms, floor,
    year_built, 2024 - year_built, price, price_per_m2, listing_date
FROM silver_archive
NATURAL LEFT JOIN (SELECT listing_date, min(date_key) AS date_key FROM dates GROUP BY ALL)
NATURAL LEFT JOIN (
    SELECT * EXCLUDE (property_key), min(property_key) AS property_key FROM properties GROUP BY ALL
)
NATURAL LEFT JOIN (
    SELECT country, city, neighborhood, min(location_key) AS location_key
    FROM (${dim_location_upsert})
    GROUP BY ALL
)
