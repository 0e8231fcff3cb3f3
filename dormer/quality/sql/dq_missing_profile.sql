SELECT
    column_name,
    count(*) FILTER (value IS NULL) AS null_rows,
    count(*) FILTER (trim(value, ' ') = '') AS blank_rows,
    (null_rows + blank_rows) / count(*) AS missing_share,
    count(DISTINCT value) AS distinct_values
FROM (SELECT COLUMNS(* EXCLUDE (load_timestamp))::VARCHAR FROM raw_listings)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
