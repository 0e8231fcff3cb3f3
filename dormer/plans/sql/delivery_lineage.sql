WITH delivered AS MATERIALIZED (
    SELECT *, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS load_timestamp FROM (${typed_lines})
),
winners AS MATERIALIZED (
    SELECT file_name, listing_id
    FROM (FROM delivered UNION ALL BY NAME FROM raw_listings)
    WHERE listing_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY ${version_precedence}, file_name) = 1
),
files AS (
    SELECT
        file_name AS name,
        count(*) FILTER (line_no != 1) AS lines,
        count(*) FILTER (line_no != 1 AND trim(line, ' ') = '') AS blank_lines,
        list(line ORDER BY line_no) FILTER (line_no != 1) AS content
    FROM listing_files
    GROUP BY ALL
)
SELECT
    name AS file_name,
    lines,
    blank_lines,
    (SELECT count(corrupt_line) FROM delivered AS d WHERE d.file_name = name) AS malformed_lines,
    (
        SELECT count(*) FROM delivered AS d
        WHERE d.file_name = name AND corrupt_line IS NULL AND listing_id IS NULL
    ) AS missing_id,
    (SELECT count(*) FROM winners AS w WHERE w.file_name = name) AS kept,
    (SELECT count(listing_id) FROM delivered AS d WHERE d.file_name = name)
        - (SELECT count(*) FROM winners AS w WHERE w.file_name = name) AS superseded,
    (
        SELECT count(*) FROM winners AS w ANTI JOIN raw_listings USING (listing_id)
        WHERE w.file_name = name
    ) AS new_listings,
    if(lines > 0, nullif(min(name) OVER (PARTITION BY content), name), NULL) AS copy_of
FROM files
