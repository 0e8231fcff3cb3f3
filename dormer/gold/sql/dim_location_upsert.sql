SELECT *, false AS is_new FROM mart_location
UNION ALL
SELECT
    (SELECT coalesce(max(location_key), 0) FROM mart_location) + rank() OVER (ORDER BY lacking),
    *,
    true
FROM (
    SELECT country, city, neighborhood FROM silver_archive
    EXCEPT
    SELECT country, city, neighborhood FROM mart_location
) AS lacking
