SELECT *, listings / sum(listings) OVER (PARTITION BY scope, country) AS share
FROM (
    SELECT
        if(grouping(country) = 1, 'all', 'country') AS scope,
        country,
        property_type,
        count(*) AS listings
    FROM (${published_listings})
    GROUP BY property_type, ROLLUP (country)
)
