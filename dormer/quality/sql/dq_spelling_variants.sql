SELECT
    column_name,
    lower(trim(spelling, ' ')) AS folded,
    count(*) AS spellings,
    sum(n)::BIGINT AS row_count,
    first(spelling ORDER BY n DESC, spelling) AS commonest
FROM (
    SELECT column_name, spelling, count(*) AS n
    FROM raw_listings UNPIVOT (
        spelling FOR column_name
        IN (property_type, city, neighborhood, heating_type, parking, energy_rating)
    )
    WHERE trim(spelling, ' ') != ''
    GROUP BY ALL
)
GROUP BY ALL
HAVING count(*) > 1
