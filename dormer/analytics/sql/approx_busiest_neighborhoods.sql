SELECT
    city_name AS city,
    given_neighborhood AS neighborhood,
    count(*) AS estimated_rows,
    sum(count(*)) OVER ()::BIGINT AS total_rows
FROM (${readings})
WHERE city_name != '' AND given_neighborhood IS NOT NULL
GROUP BY city_name, given_neighborhood
QUALIFY estimated_rows / total_rows >= 0.002
