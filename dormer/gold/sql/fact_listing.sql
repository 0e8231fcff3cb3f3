SELECT
    listing_id, date_key, location_key, property_key, surface_m2, num_rooms, num_bathrooms, floor,
    year_built, property_age, price, price_per_m2, listing_date
FROM silver_archive
NATURAL LEFT JOIN (${dim_date})
NATURAL LEFT JOIN (${dim_location})
NATURAL LEFT JOIN (${dim_property})
