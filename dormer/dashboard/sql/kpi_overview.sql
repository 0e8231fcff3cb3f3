SELECT
    if(grouping(country) = 1, 'all', 'country') AS scope,
    country,
    count(*) AS listings,
    avg(price) AS avg_price,
    avg(surface_m2) AS avg_surface_m2
FROM (${published_listings})
GROUP BY ROLLUP (country)
