-- Every data line of the deliveries, split into its 16 fields or kept whole as malformed.
WITH split AS (
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS written
    FROM listing_files
    WHERE line_no != 1 AND trim(line, ' ') != ''
),
unquoted AS (
    SELECT *, CASE WHEN len(written) = 16 THEN [
        nullif(CASE WHEN w LIKE '"%"' THEN replace(w[2:-2], '""', '"') ELSE w END, '')
        FOR w IN written
    ] END AS f
    FROM split
)
SELECT
    f[1] AS listing_id, f[2] AS property_type, f[3] AS country, f[4] AS city,
    f[5] AS neighborhood, f[6] AS surface_m2, f[7] AS num_rooms, f[8] AS num_bathrooms,
    f[9] AS floor, f[10] AS year_built, f[11] AS price, f[12] AS listing_date,
    f[13] AS condition, f[14] AS heating_type, f[15] AS parking, f[16] AS energy_rating,
    CASE WHEN f IS NULL THEN line END AS corrupt_line, file_name
FROM unquoted
