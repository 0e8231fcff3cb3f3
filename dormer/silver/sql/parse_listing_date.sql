SELECT
    listing_id,
    listing_date AS raw_date,
    coalesce(given_date, DATE '2022-01-01') AS listing_date,
    if(given_date NOTNULL, date_format, 'default') AS date_format
FROM (${readings})
WHERE listing_id IS NOT NULL
