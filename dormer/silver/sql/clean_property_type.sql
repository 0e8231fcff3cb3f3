SELECT
    raw_type,
    if(type_name = 'apt', 'apartment', type_name) AS property_type,
    row_count,
    (property_type IN ('apartment', 'house', 'villa', 'studio', 'duplex', 'penthouse')) IS TRUE
        AS accepted
FROM (
    SELECT property_type AS raw_type, type_name, count(*) AS row_count
    FROM (${readings})
    GROUP BY ALL
)
