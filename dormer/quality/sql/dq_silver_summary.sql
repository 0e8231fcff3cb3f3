SELECT
    count(*) AS row_count,
    count(DISTINCT listing_id) AS distinct_ids,
    row_count - distinct_ids AS duplicate_rows,
    (SELECT count(*) FROM (${dq_quarantine}) WHERE test_name = 'not_null') AS null_cells,
    min(price) AS min_price,
    max(surface_m2) AS max_surface_m2
FROM silver_archive
