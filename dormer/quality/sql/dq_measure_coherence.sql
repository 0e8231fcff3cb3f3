SELECT *
FROM (
    SELECT
        listing_id,
        'price_per_m2' AS measure,
        price_per_m2 AS stored,
        if(price > 0 AND surface_m2 > 0, price / surface_m2, NULL) AS expected
    FROM silver_archive
    UNION ALL
    SELECT listing_id, 'property_age', property_age, 2024 - year_built FROM silver_archive
)
WHERE (stored IS NULL) != (expected IS NULL) OR abs(stored - expected) > 0.01
