WITH readings AS (${readings})
SELECT
    avg(given_price) AS avg_price,
    round(avg(nullif(surface_m2, 9999)) FILTER (surface_m2 >= 10)) AS avg_surface,
    median(num_rooms) AS median_rooms,
    median(num_bathrooms::DOUBLE) AS median_bathrooms,
    median(year_built::DOUBLE) AS median_year_built,
    median(floor::DOUBLE) AS median_floor,
    (
        SELECT stated_rating FROM readings WHERE stated_rating IS NOT NULL
        GROUP BY stated_rating ORDER BY count(*) DESC, stated_rating LIMIT 1
    ) AS energy_mode
FROM readings
