SELECT
    country,
    row_number() OVER (PARTITION BY country ORDER BY median(price_per_m2) DESC, city)::INTEGER
        AS position,
    city,
    count(*) AS listings,
    median(price_per_m2) AS median_price_per_m2
FROM (${published_listings})
WHERE price_per_m2 IS NOT NULL AND country IS NOT NULL AND city IS NOT NULL
GROUP BY country, city
HAVING count(*) >= 5
QUALIFY position <= 10
