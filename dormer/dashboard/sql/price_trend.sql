SELECT year, quarter, count(*) AS listings, avg(price) AS avg_price
FROM (${published_listings})
GROUP BY year, quarter
