SELECT
    city_name AS city,
    given_country AS stated_country,
    city_country AS expected_country,
    count(*) AS row_count
FROM (${readings})
JOIN (${well_known_cities}) USING (city_name)
WHERE lower(given_country) != lower(city_country)
GROUP BY ALL
