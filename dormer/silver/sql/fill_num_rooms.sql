SELECT
    listing_id,
    coalesce(given_rooms, group_rooms, round(overall.median_rooms)) AS num_rooms,
    CASE WHEN given_rooms NOTNULL THEN 'given' WHEN group_rooms NOTNULL THEN 'group'
         WHEN overall.median_rooms NOTNULL THEN 'global' ELSE 'none' END AS source
FROM (${with_stand_ins})
