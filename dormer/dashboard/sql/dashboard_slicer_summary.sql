SELECT
    grouping(country) = 0 AS by_country,
    grouping(property_type) = 0 AS by_type,
    grouping(condition) = 0 AS by_condition,
    country,
    property_type,
    condition,
    count(*) AS listings,
    avg(price) AS avg_price,
    avg(surface_m2) AS avg_surface_m2,
    avg(price_per_m2) AS avg_price_per_m2,
    avg(property_age) AS avg_age,
    count(*) FILTER (parking = 'YES') / count(*) AS parking_share
FROM (${published_listings})
GROUP BY CUBE (country, property_type, condition)
HAVING count(*) > 0
