WITH members (dimension, key, member) AS (
    SELECT 'location', location_key, [country, city, neighborhood] FROM mart_location
    UNION ALL
    SELECT 'property', property_key,
        [property_type, condition, heating_type, parking, energy_rating]
    FROM mart_property
    UNION ALL
    SELECT 'date', date_key, [listing_date::VARCHAR] FROM mart_date
),
marked AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY dimension, member) > 1 AS member_repeats,
        count(*) OVER (PARTITION BY dimension, key) > 1 AS key_repeats
    FROM members
)
SELECT
    dimension,
    count(member) AS row_count,
    count(DISTINCT member) AS members,
    count(DISTINCT member) FILTER (member_repeats) AS repeated_members,
    count(DISTINCT key) FILTER (key_repeats) AS repeated_keys,
    count(*) FILTER (list_count(member) < len(member)) AS incomplete_rows,
    repeated_members = 0 AND repeated_keys = 0 AS passed
FROM (SELECT unnest(['location', 'property', 'date']) AS dimension)
LEFT JOIN marked USING (dimension)
GROUP BY dimension
