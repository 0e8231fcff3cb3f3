SELECT
    listing_id,
    coalesce(floor, group_floor, overall.median_floor) AS floor,
    coalesce(year_built, overall.median_year_built) AS year_built,
    coalesce(num_bathrooms, overall.median_bathrooms) AS num_bathrooms
FROM (${with_stand_ins})
