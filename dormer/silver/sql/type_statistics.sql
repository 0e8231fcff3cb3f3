SELECT numbers.*, heating.heating_type AS heating_mode
FROM (
    SELECT
        type_name AS property_type,
        round(avg(given_surface)) AS avg_surface,
        median(given_rooms) AS median_rooms,
        median(floor::DOUBLE) AS median_floor
    FROM (${readings})
    WHERE type_name IS NOT NULL
    GROUP BY ALL
) AS numbers
LEFT JOIN (${heating_mode}) AS heating USING (property_type)
