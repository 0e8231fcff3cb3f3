SELECT
    if(grouping(property_type) = 1, 'all', 'type') AS scope,
    property_type,
    count(*) AS listings,
    avg(property_age) AS avg_age
FROM (${published_listings})
GROUP BY ROLLUP (property_type)
