WITH readings AS (${readings}),
unread AS (
    SELECT 'price' AS column_name, price AS text FROM readings WHERE stated_price IS NULL
    UNION ALL
    SELECT 'listing_date', listing_date FROM readings WHERE given_date IS NULL
),
shaped AS (
    SELECT
        *,
        if(contains(text, '0000'), NULL, translate(text, '/.', '--')) AS dashed,
        text SIMILAR TO '([0-9]{1,2}[-/.]){2}[0-9]{4}' AS year_last,
        text SIMILAR TO '[0-9]{4}([-/.][0-9]{1,2}){2}' AS year_first
    FROM unread
    WHERE trim(text, ' ') != ''
)
SELECT
    column_name,
    CASE
        WHEN NOT regexp_matches(text, '[0-9]') THEN 'no digits'
        WHEN column_name = 'price' OR NOT (year_last OR year_first) THEN 'other format'
        WHEN year_last AND try_strptime(dashed, '%d-%m-%Y') IS NOT NULL
            THEN if(length(text) < 10, 'unpadded', 'other format')
        WHEN year_last AND try_strptime(dashed, '%m-%d-%Y') IS NOT NULL THEN 'month first'
        WHEN year_first AND try_strptime(dashed, '%Y-%m-%d') IS NOT NULL THEN 'year first'
        ELSE 'impossible day'
    END AS reason,
    regexp_replace(text, if(column_name = 'price', '[0-9]+', '[0-9]'), '9', 'g') AS shape,
    count(*) AS row_count,
    min(text) AS example
FROM shaped
GROUP BY ALL
