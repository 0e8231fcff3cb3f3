SELECT *, count(*) AS merged_rows
FROM (
    SELECT fact.* REPLACE (
        coalesce(kept_date, fact.date_key) AS date_key,
        coalesce(kept_location, fact.location_key) AS location_key,
        coalesce(kept_property, fact.property_key) AS property_key
    )
    FROM mart_fact AS fact
    LEFT JOIN (
        SELECT date_key, min(date_key) OVER (PARTITION BY listing_date, year, month, day, quarter)
        FROM mart_date
    ) AS dates (old_date, kept_date) ON old_date = date_key
    LEFT JOIN (
        SELECT location_key, min(location_key) OVER (PARTITION BY country, city, neighborhood)
        FROM mart_location
    ) AS locations (old_location, kept_location) ON old_location = location_key
    LEFT JOIN (
        SELECT property_key, min(property_key) OVER (
            PARTITION BY property_type, condition, heating_type, parking, energy_rating
        )
        FROM mart_property
    ) AS properties (old_property, kept_property) ON old_property = property_key
)
GROUP BY ALL
