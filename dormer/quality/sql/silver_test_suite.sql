WITH tests (test_name, column_name) AS (
    SELECT 'not_null', unnest([
        'listing_id', 'property_type', 'country', 'city', 'neighborhood', 'surface_m2', 'num_rooms',
        'num_bathrooms', 'floor', 'year_built', 'price', 'listing_date', 'condition',
        'heating_type', 'parking', 'energy_rating', 'property_age', 'price_per_m2'
    ])
    UNION ALL
    SELECT 'unique', 'listing_id'
    UNION ALL
    SELECT 'accepted_values', unnest(['property_type', 'condition', 'parking', 'energy_rating'])
)
SELECT
    tests.*,
    CASE tests.test_name
        WHEN 'not_null' THEN count(failures.test_name)
        WHEN 'unique' THEN count(DISTINCT listing_id)
        ELSE count(DISTINCT bad_value)
    END AS violations,
    count(failures.test_name) AS failing_rows,
    count(failures.test_name) = 0 AS passed
FROM tests
LEFT JOIN (${dq_quarantine}) AS failures
    ON failures.test_name = tests.test_name AND failures.column_name = tests.column_name
GROUP BY tests.test_name, tests.column_name
