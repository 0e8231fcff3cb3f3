WITH cells AS (
    FROM (SELECT listing_id AS id, COLUMNS(*)::VARCHAR FROM silver_archive)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (id))))
),
vocabularies (column_name, accepted) AS (
    VALUES ('property_type', ['apartment', 'house', 'villa', 'studio', 'duplex', 'penthouse']),
           ('condition', ['New', 'Good', 'Renovated', 'Old']),
           ('parking', ['YES', 'NO', 'UNKNOWN']),
           ('energy_rating', ['A', 'B', 'C', 'D', 'E', 'F', 'G'])
)
SELECT id AS listing_id, 'not_null' AS test_name, column_name, value AS bad_value
FROM cells WHERE value IS NULL
UNION ALL
SELECT listing_id, 'unique', 'listing_id', NULL
FROM silver_archive QUALIFY count(listing_id) OVER (PARTITION BY listing_id) > 1
UNION ALL
SELECT id, 'accepted_values', column_name, value
FROM cells JOIN vocabularies USING (column_name) WHERE NOT list_contains(accepted, value)
