SELECT
    listing_id,
    coalesce(given_heating, group_heating, 'unknown') AS heating_type,
    CASE WHEN given_heating NOTNULL THEN 'given' WHEN group_heating NOTNULL THEN 'group'
         ELSE 'default' END AS source
FROM (${with_stand_ins})
