WITH uses (dimension, key) AS (
    SELECT 'location', location_key FROM mart_fact
    UNION ALL SELECT 'property', property_key FROM mart_fact
    UNION ALL SELECT 'date', date_key FROM mart_fact
),
members (dimension, key) AS (
    SELECT 'location', location_key FROM mart_location
    UNION ALL SELECT 'property', property_key FROM mart_property
    UNION ALL SELECT 'date', date_key FROM mart_date
),
findings AS (
    SELECT *, 'matched' AS finding FROM uses SEMI JOIN members USING (dimension, key)
    UNION ALL
    SELECT *, if(key IS NULL, 'null', 'orphan') FROM uses ANTI JOIN members USING (dimension, key)
    UNION ALL
    SELECT *, 'unused' FROM members ANTI JOIN uses USING (dimension, key)
    UNION ALL
    SELECT unnest(['location', 'property', 'date']), NULL, NULL
)
SELECT
    dimension,
    count(*) FILTER (finding = 'matched') AS matched_rows,
    count(*) FILTER (finding = 'null') AS null_key_rows,
    count(*) FILTER (finding = 'orphan') AS orphan_rows,
    count(DISTINCT key) FILTER (finding = 'orphan') AS orphan_keys,
    count(*) FILTER (finding = 'unused') AS unused_keys,
    orphan_rows = 0 AS passed
FROM findings
GROUP BY dimension
