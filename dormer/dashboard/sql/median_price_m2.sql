SELECT
    if(grouping(country) = 1, 'all', 'country') AS scope,
    country,
    count(*) AS listings,
    median(price_per_m2) AS median_price_per_m2
FROM (${published_listings})
WHERE price_per_m2 IS NOT NULL
GROUP BY ROLLUP (country)
