SELECT
    listing_id,
    city_name AS city,
    coalesce(given_country, city_country, 'Unknown') AS country,
    CASE WHEN given_country NOTNULL THEN 'given' WHEN city_country NOTNULL THEN 'city'
         ELSE 'default' END AS source
FROM (${with_stand_ins})
