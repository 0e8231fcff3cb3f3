SELECT
    listing_id,
    price AS raw_price,
    coalesce(given_price, overall.avg_price) AS price,
    CASE WHEN given_price NOTNULL THEN 'given' WHEN overall.avg_price NOTNULL THEN 'global'
         ELSE 'none' END AS source
FROM (${with_stand_ins})
