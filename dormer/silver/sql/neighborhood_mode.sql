SELECT
    *,
    sum(votes) OVER (PARTITION BY city)::BIGINT AS total_votes,
    count(*) OVER (PARTITION BY city, votes) > 1 AS tied
FROM (
    SELECT city_name AS city, given_neighborhood AS neighborhood, count(*) AS votes
    FROM (${readings})
    WHERE city_name IS NOT NULL AND given_neighborhood IS NOT NULL
    GROUP BY ALL
)
QUALIFY neighborhood
    = first(neighborhood) OVER (PARTITION BY city ORDER BY votes DESC, neighborhood)
