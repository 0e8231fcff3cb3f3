WITH cells AS (
    SELECT unnest([
        {column_name: 'country', raw: country, readable: true},
        ('neighborhood', neighborhood, true),
        ('surface_m2', surface_m2::VARCHAR, given_surface NOTNULL),
        ('num_rooms', num_rooms::VARCHAR, given_rooms NOTNULL),
        ('num_bathrooms', num_bathrooms::VARCHAR, true),
        ('floor', floor::VARCHAR, true),
        ('year_built', year_built::VARCHAR, true),
        ('price', price, given_price NOTNULL),
        ('listing_date', listing_date, given_date NOTNULL),
        ('condition', condition, true),
        ('heating_type', heating_type, true),
        ('parking', parking, given_parking NOTNULL),
        ('energy_rating', energy_rating, given_rating NOTNULL)
    ], recursive := true)
    FROM (${kept_rows})
)
SELECT
    column_name,
    count(*) FILTER (trim(raw, ' ') != '' AND readable) AS kept,
    count(*) FILTER (raw IS NULL OR trim(raw, ' ') = '') AS missing,
    count(*) FILTER (trim(raw, ' ') != '' AND NOT readable) AS rejected,
    (missing + rejected) / count(*) AS filled_share
FROM cells
GROUP BY column_name
