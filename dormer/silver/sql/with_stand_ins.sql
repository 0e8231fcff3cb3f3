-- Every raw row with an id, with its readings and every stand-in that could replace them.
SELECT
    r.*,
    city_country,
    nullif(array_to_string(
        [upper(word[1]) || lower(word[2:]) FOR word IN string_split(trim(r.condition, ' '), ' ')],
        ' '
    ), '') AS given_condition,
    MAP {'A': 'New', 'B': 'New', 'C': 'Good', 'D': 'Renovated', 'E': 'Old', 'F': 'Old', 'G': 'Old'}[
        given_rating
    ] AS rating_condition,
    of_city.neighborhood AS group_neighborhood,
    of_type.avg_surface AS group_surface,
    round(of_type.median_rooms) AS group_rooms,
    of_type.median_floor AS group_floor,
    of_type.heating_mode AS group_heating,
    of_size.parking AS group_parking,
    of_period.energy_rating AS group_rating,
    (SELECT statistics FROM (${global_statistics}) AS statistics) AS overall
FROM (${readings}) AS r
LEFT JOIN (${well_known_cities}) USING (city_name)
LEFT JOIN (${neighborhood_mode}) AS of_city ON of_city.city = r.city_name
LEFT JOIN (${type_statistics}) AS of_type ON of_type.property_type = r.type_name
LEFT JOIN (${parking_mode}) AS of_size
    ON of_size.property_type = r.type_name AND of_size.surface_range = r.surface_range
LEFT JOIN (${energy_mode}) AS of_period
    ON of_period.property_type = r.type_name
    AND of_period.year_range = r.year_range
    AND of_period.heating_type = r.heating_name
WHERE listing_id IS NOT NULL
