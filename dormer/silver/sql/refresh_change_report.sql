WITH later AS MATERIALIZED (${silver_listings}),
earlier AS MATERIALIZED (
    WITH raw_listings AS (
        FROM main.raw_listings WHERE load_timestamp < TIMESTAMPTZ '2026-01-01 00:00:00+00'
    )
    FROM (${silver_listings})
),
cells AS (
    FROM (
        SELECT 'later' AS build, listing_id, COLUMNS(* EXCLUDE (listing_id))::VARCHAR FROM later
        UNION ALL
        SELECT 'earlier', listing_id, COLUMNS(* EXCLUDE (listing_id))::VARCHAR FROM earlier
    )
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (build, listing_id))))
),
pairs AS (
    SELECT
        listing_id,
        column_name,
        count(*) = 2 AS in_both,
        max(value) FILTER (build = 'earlier') AS before,
        max(value) FILTER (build = 'later') AS after
    FROM cells
    GROUP BY ALL
)
SELECT
    CASE WHEN NOT in_both THEN 'new' WHEN resent THEN 'resent' ELSE 'untouched' END AS status,
    column_name,
    count(*) AS listings,
    count(*) FILTER (in_both AND before IS DISTINCT FROM after AND NOT coalesce(
        regexp_full_match(column_name, 'surface_m2|num_.*|floor|year_built|price.*|property_age')
        AND abs(try_cast(before AS DOUBLE) - try_cast(after AS DOUBLE)) <= 0.001, false
    )) AS changed
FROM pairs
JOIN (
    SELECT listing_id, max(load_timestamp) >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AS resent
    FROM raw_listings
    GROUP BY ALL
) USING (listing_id)
GROUP BY ALL
