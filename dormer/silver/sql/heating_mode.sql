SELECT
    *,
    sum(votes) OVER (PARTITION BY property_type)::BIGINT AS total_votes,
    count(*) OVER (PARTITION BY property_type, votes) > 1 AS tied
FROM (
    SELECT type_name AS property_type, given_heating AS heating_type, count(*) AS votes
    FROM (${readings})
    WHERE type_name IS NOT NULL AND given_heating IS NOT NULL
    GROUP BY ALL
)
QUALIFY heating_type
    = first(heating_type) OVER (PARTITION BY property_type ORDER BY votes DESC, heating_type)
