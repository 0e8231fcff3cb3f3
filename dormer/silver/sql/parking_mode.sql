SELECT
    property_type,
    surface_range,
    if(yes_votes > no_votes, 'YES', 'NO') AS parking,
    yes_votes,
    no_votes
FROM (
    SELECT
        type_name AS property_type,
        surface_range,
        count(*) FILTER (given_parking = 'YES') AS yes_votes,
        count(*) FILTER (given_parking = 'NO') AS no_votes
    FROM (${readings})
    WHERE type_name IS NOT NULL AND given_parking IS NOT NULL
    GROUP BY ALL
)
