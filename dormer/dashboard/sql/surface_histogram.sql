SELECT
    floor(surface_m2 / 25)::BIGINT * 25 AS bin_start,
    count(*) AS listings,
    count(*) / sum(count(*)) OVER () AS share
FROM mart_fact
WHERE surface_m2 IS NOT NULL
GROUP BY bin_start
