SELECT
    if(grouping(property_type) = 1, 'all', 'type') AS scope,
    property_type,
    country,
    count(*) AS listings,
    avg(price) AS avg_price
FROM (${published_listings})
WHERE price IS NOT NULL
GROUP BY country, ROLLUP (property_type)
