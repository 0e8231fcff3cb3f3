SELECT
    floor(price / 50000)::BIGINT * 50000 AS bin_start,
    count(*) AS listings,
    count(*) / sum(count(*)) OVER () AS share
FROM mart_fact
WHERE price IS NOT NULL
GROUP BY bin_start
