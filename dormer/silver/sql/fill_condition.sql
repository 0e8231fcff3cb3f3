SELECT
    listing_id,
    coalesce(given_condition, rating_condition, 'Good') AS condition,
    CASE WHEN given_condition NOTNULL THEN 'given' WHEN rating_condition NOTNULL THEN 'rating'
         ELSE 'default' END AS source
FROM (${with_stand_ins})
