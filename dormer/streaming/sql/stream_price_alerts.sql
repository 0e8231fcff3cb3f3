SELECT *, if(price_per_m2 > baseline, 'high', 'low') AS direction
FROM (
    SELECT listing_id, load_timestamp, city_name AS city, given_price / surface_m2 AS price_per_m2
    FROM (${readings})
    WHERE listing_id IS NOT NULL AND surface_m2 > 0 AND surface_m2 != 9999 AND city_name != ''
)
JOIN (
    SELECT city, median(price_per_m2) AS baseline
    FROM silver_archive
    WHERE price_per_m2 > 0
    GROUP BY city
    HAVING count(*) >= 20
) USING (city)
WHERE price_per_m2 NOT BETWEEN baseline / 4 AND baseline * 4
