SELECT
    if(grouping(condition) = 1, 'all', 'condition') AS scope,
    condition,
    count(*) AS listings,
    count(*) FILTER (parking = 'YES') AS with_parking,
    with_parking / nullif(listings, 0) AS share
FROM (${published_listings})
GROUP BY ROLLUP (condition)
