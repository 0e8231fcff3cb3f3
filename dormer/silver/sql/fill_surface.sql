SELECT
    listing_id,
    coalesce(given_surface, group_surface, overall.avg_surface) AS surface_m2,
    CASE WHEN given_surface NOTNULL THEN 'given' WHEN group_surface NOTNULL THEN 'group'
         WHEN overall.avg_surface NOTNULL THEN 'global' ELSE 'none' END AS source
FROM (${with_stand_ins})
