SELECT
    listing_id,
    coalesce(given_parking, group_parking, 'NO') AS parking,
    CASE WHEN given_parking NOTNULL THEN 'given' WHEN group_parking NOTNULL THEN 'group'
         ELSE 'default' END AS source
FROM (${with_stand_ins})
