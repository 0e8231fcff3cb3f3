SELECT
    city_name AS city,
    count(*) AS listings,
    count(given_price) AS priced,
    avg(given_price) AS avg_price
FROM (${kept_rows})
GROUP BY city_name
