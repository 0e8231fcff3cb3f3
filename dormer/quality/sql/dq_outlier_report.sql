SELECT
    type_name AS property_type,
    count(*) AS row_count,
    count(*) FILTER (surface_m2 = 9999) AS surface_sentinel,
    count(*) FILTER (surface_m2 < min_surface) AS surface_too_small,
    count(*) FILTER (surface_m2 > max_surface AND surface_m2 != 9999) AS surface_too_large,
    count(*) FILTER (num_rooms > max_rooms) AS too_many_rooms,
    count(*) FILTER (stated_price < 1000) AS price_too_low
FROM (${readings})
GROUP BY type_name
