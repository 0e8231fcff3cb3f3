SELECT
    type_name AS property_type,
    year_range,
    heating_name AS heating_type,
    first(stated_rating ORDER BY n DESC, stated_rating) AS energy_rating,
    max(n) AS votes,
    sum(n)::BIGINT AS total_votes
FROM (
    SELECT type_name, year_range, heating_name, stated_rating, count(*) AS n
    FROM (${readings})
    WHERE type_name IS NOT NULL AND heating_name IS NOT NULL AND stated_rating IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
