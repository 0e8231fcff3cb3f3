SELECT source, country AS label, measure, value
FROM (
    SELECT country, listings::DOUBLE AS listings, avg_price, avg_surface_m2
    FROM (${kpi_overview})
    WHERE scope = 'country'
) UNPIVOT INCLUDE NULLS (value FOR measure IN (listings, avg_price, avg_surface_m2)),
(VALUES ('star'), ('summary')) AS sources (source)
UNION ALL
SELECT 'check', dimension, measure, value
FROM (UNPIVOT (${dq_key_integrity}) ON * EXCLUDE (dimension, passed) INTO NAME measure VALUE value)
UNION ALL
SELECT 'check', dimension, measure, value
FROM (
    UNPIVOT (${dq_dimension_validity}) ON * EXCLUDE (dimension, passed)
    INTO NAME measure VALUE value
)
