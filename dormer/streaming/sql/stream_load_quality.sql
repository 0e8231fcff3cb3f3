SELECT
    make_timestamp(epoch_us(load_timestamp))::DATE AS load_day,
    count(*) AS row_count,
    count(*) FILTER (listing_id IS NULL) AS missing_id,
    count(*) FILTER (surface_m2 IS NULL OR surface_m2 = 9999) AS bad_surface,
    count(*) FILTER (given_price IS NULL) AS bad_price,
    count(*) FILTER (given_date IS NULL) AS bad_date
FROM (${readings})
GROUP BY load_day
