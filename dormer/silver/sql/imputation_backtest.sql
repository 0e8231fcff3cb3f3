WITH recent AS (
    SELECT * FROM (${with_stand_ins}) WHERE load_timestamp >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
),
pairs AS (
    WITH raw_listings AS (
        FROM main.raw_listings WHERE load_timestamp < TIMESTAMPTZ '2026-01-01 00:00:00+00'
    )
    SELECT
        [
            {name: 'country', given: given_country, guess: coalesce(city_country, 'Unknown')},
            ('neighborhood', given_neighborhood, coalesce(of_city.neighborhood, 'unknown')),
            ('listing_date', given_date::VARCHAR, '2022-01-01'),
            ('condition', given_condition, coalesce(rating_condition, 'Good')),
            ('heating_type', given_heating, coalesce(of_type.heating_mode, 'unknown')),
            ('parking', given_parking, coalesce(of_size.parking, 'NO')),
            ('energy_rating', given_rating, coalesce(of_period.energy_rating, past.energy_mode))
        ] AS texts,
        [
            {name: 'price', given: given_price, guess: past.avg_price},
            ('surface_m2', given_surface, coalesce(of_type.avg_surface, past.avg_surface)),
            ('num_rooms', given_rooms, round(coalesce(of_type.median_rooms, past.median_rooms))),
            ('num_bathrooms', r.num_bathrooms, past.median_bathrooms),
            ('floor', r.floor, coalesce(of_type.median_floor, past.median_floor)),
            ('year_built', r.year_built, past.median_year_built)
        ] AS numbers
    FROM (SELECT *, (SELECT s FROM (${global_statistics}) AS s) AS past FROM recent) AS r
    LEFT JOIN (${neighborhood_mode}) AS of_city ON of_city.city = r.city_name
    LEFT JOIN (${type_statistics}) AS of_type ON of_type.property_type = r.type_name
    LEFT JOIN (${parking_mode}) AS of_size
        ON of_size.property_type = r.type_name AND of_size.surface_range = r.surface_range
    LEFT JOIN (${energy_mode}) AS of_period
        ON of_period.property_type = r.type_name
        AND of_period.year_range = r.year_range
        AND of_period.heating_type = r.heating_name
),
scores (column_name, hit, error) AS (
    SELECT name, given = guess, NULL FROM (SELECT unnest(texts, recursive := true) FROM pairs)
    UNION ALL
    SELECT name, given = guess, abs(given - guess)
    FROM (SELECT unnest(numbers, recursive := true) FROM pairs)
)
SELECT column_name, count(hit) AS compared, avg(hit::INTEGER) AS hit_share, avg(error) AS mean_error
FROM scores
GROUP BY column_name
