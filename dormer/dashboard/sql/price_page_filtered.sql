WITH selected AS (
    SELECT * FROM (${published_listings})
    WHERE price BETWEEN 100000 AND 750000 AND property_type IN ('apartment', 'house')
)
SELECT 'country' AS visual, country AS label, count(*) AS listings, avg(price) AS value
FROM selected GROUP BY country
UNION ALL
SELECT 'city', city, count(*), avg(price) FROM selected GROUP BY city
UNION ALL
SELECT 'trend', year || '-Q' || quarter, count(*), avg(price) FROM selected GROUP BY year, quarter
UNION ALL
SELECT
    'histogram',
    (floor(price / 50000)::BIGINT * 50000)::VARCHAR AS bin,
    count(*),
    count(*) / sum(count(*)) OVER ()
FROM selected GROUP BY bin
UNION ALL
SELECT 'median_m2', 'all', count(*), median(price_per_m2) FROM selected HAVING count(*) > 0
