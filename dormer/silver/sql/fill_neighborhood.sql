SELECT
    listing_id,
    city_name AS city,
    coalesce(given_neighborhood, group_neighborhood, 'unknown') AS neighborhood,
    CASE WHEN given_neighborhood NOTNULL THEN 'given' WHEN group_neighborhood NOTNULL THEN 'group'
         ELSE 'default' END AS source
FROM (${with_stand_ins})
