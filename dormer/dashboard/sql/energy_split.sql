SELECT energy_rating, count(*) AS listings, count(*) / sum(count(*)) OVER () AS share
FROM (${published_listings})
GROUP BY energy_rating
