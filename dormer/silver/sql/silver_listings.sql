SELECT
    *,
    2026 - year_built AS property_age,
    -- Rounds the number as it is written, not its binary approximation.
    if(least(price, surface_m2) > 0, coalesce(
        round(try_cast((price / surface_m2)::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE,
        price / surface_m2
    ), NULL) AS price_per_m2
FROM (
    SELECT
        listing_id,
        if(type_name = 'apt', 'apartment', type_name) AS property_type,
        coalesce(given_country, city_country, 'Unknown') AS country,
        city_name AS city,
        coalesce(given_neighborhood, group_neighborhood, 'unknown') AS neighborhood,
        coalesce(given_surface, group_surface, overall.avg_surface) AS surface_m2,
        coalesce(given_rooms, group_rooms, round(overall.median_rooms)) AS num_rooms,
        coalesce(num_bathrooms, overall.median_bathrooms) AS num_bathrooms,
        coalesce(floor, group_floor, overall.median_floor) AS floor,
        coalesce(year_built, overall.median_year_built) AS year_built,
        coalesce(given_price, overall.avg_price) AS price,
        coalesce(given_date, DATE '2022-01-01') AS listing_date,
        coalesce(given_condition, rating_condition, 'Good') AS condition,
        coalesce(given_heating, group_heating, 'unknown') AS heating_type,
        coalesce(given_parking, group_parking, 'NO') AS parking,
        coalesce(given_rating, group_rating, overall.energy_mode) AS energy_rating
    FROM (${kept_rows})
)
