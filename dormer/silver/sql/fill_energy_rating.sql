SELECT
    listing_id,
    coalesce(given_rating, group_rating, overall.energy_mode) AS energy_rating,
    CASE WHEN given_rating NOTNULL THEN 'given' WHEN group_rating NOTNULL THEN 'group'
         WHEN overall.energy_mode NOTNULL THEN 'global' ELSE 'none' END AS source
FROM (${with_stand_ins})
