WITH readings AS (${readings}),
elected AS (
    SELECT
        city_name,
        first(given_country ORDER BY n DESC, given_country) AS winner,
        max(n) AS votes,
        sum(n)::BIGINT AS total_votes
    FROM (
        SELECT city_name, given_country, count(*) AS n FROM readings
        WHERE city_name != '' AND given_country IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT
    listing_id,
    city_name AS city,
    coalesce(winner, 'Unknown') AS country,
    coalesce(votes, 0) AS votes,
    coalesce(total_votes, 0) AS total_votes
FROM readings
LEFT JOIN elected USING (city_name)
WHERE listing_id IS NOT NULL AND given_country IS NULL
