SELECT
    if(grouping(condition) = 1, 'all', 'condition') AS scope,
    condition,
    city,
    count(*) AS listings,
    avg(price) AS avg_price,
    avg(surface_m2) AS avg_surface_m2,
    avg(price_per_m2) AS avg_price_per_m2
FROM (${published_listings})
GROUP BY city, ROLLUP (condition)
