SELECT *, avg_price / avg_given_price AS bias_ratio
FROM (
    SELECT
        coalesce(given_country, city_country, 'Unknown') AS country,
        count(*) AS listings,
        count(*) FILTER (given_price IS NULL) AS filled_listings,
        avg(coalesce(given_price, overall.avg_price)) AS avg_price,
        avg(given_price) AS avg_given_price
    FROM (${kept_rows})
    GROUP BY ALL
)
