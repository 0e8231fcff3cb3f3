SELECT
    city,
    count(*) AS listings,
    avg(price) AS avg_price,
    avg(surface_m2) AS avg_surface_m2,
    avg(price_per_m2) AS avg_price_per_m2
FROM (${silver_listings})
GROUP BY city
