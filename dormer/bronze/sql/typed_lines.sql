-- The delivered lines with their number fields read, malformed lines included.
WITH lines AS (
    SELECT
        *,
        ' *[+-]?[0-9]+ *' AS whole,
        ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *' AS decimal,
        [listing_id, surface_m2, num_rooms, num_bathrooms, floor, year_built] AS texts
    FROM (${delivered_lines})
),
typed AS (
    SELECT * EXCLUDE (whole, decimal) REPLACE (
        if(listing_id SIMILAR TO whole, try_cast(listing_id AS BIGINT), NULL) AS listing_id,
        if(surface_m2 SIMILAR TO decimal AND isfinite(try_cast(surface_m2 AS DOUBLE)),
           try_cast(surface_m2 AS DOUBLE), NULL) AS surface_m2,
        if(num_rooms SIMILAR TO decimal AND isfinite(try_cast(num_rooms AS DOUBLE)),
           try_cast(num_rooms AS DOUBLE), NULL) AS num_rooms,
        if(num_bathrooms SIMILAR TO whole, try_cast(num_bathrooms AS INT), NULL) AS num_bathrooms,
        if(floor SIMILAR TO whole, try_cast(floor AS INT), NULL) AS floor,
        if(year_built SIMILAR TO whole, try_cast(year_built AS INT), NULL) AS year_built
    )
    FROM lines
)
SELECT * EXCLUDE (texts), CAST(
    len([text FOR text IN texts IF trim(text, ' ') != ''])
    - list_count([listing_id, surface_m2, num_rooms, num_bathrooms, floor, year_built])
AS INTEGER) AS bad_numbers
FROM typed
