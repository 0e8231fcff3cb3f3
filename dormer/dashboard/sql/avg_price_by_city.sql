SELECT city, count(*) AS listings, avg(price) AS avg_price
FROM (${published_listings})
WHERE price IS NOT NULL
GROUP BY city
