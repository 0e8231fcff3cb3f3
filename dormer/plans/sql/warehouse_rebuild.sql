WITH silver_archive AS MATERIALIZED (${silver_listings}),
mart_fact AS (${fact_listing}),
mart_location AS (${dim_location}),
mart_property AS (${dim_property}),
mart_date AS (${dim_date})
SELECT
    listing_id, date_key, location_key, property_key, country, city, neighborhood, property_type,
    condition, year, quarter, price, price_per_m2
FROM (${published_listings})
