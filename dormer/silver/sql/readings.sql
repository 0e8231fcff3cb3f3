-- Every raw row, with what each cleaning rule reads from it.
WITH limits (type_name, min_surface, max_surface, max_rooms) AS (
    VALUES ('studio', 15, 60, 2), ('apartment', 30, 300, 6), ('duplex', 50, 350, 8),
           ('house', 60, 600, 10), ('villa', 80, 800, 12), ('penthouse', 80, 500, 8)
),
trimmed AS (
    SELECT
        *,
        lower(trim(property_type, ' ')) AS type_name,
        trim(city, ' ') AS city_name,
        lower(trim(heating_type, ' ')) AS heating_name,
        upper(trim(energy_rating, ' ')) AS rating,
        lower(trim(parking, ' ')) AS answer,
        trim(replace(price, ' EUR', ''), ' ') AS price_text,
        regexp_replace(listing_date, '[0-9]', '9', 'g') AS date_shape
    FROM raw_listings
)
SELECT
    *,
    nullif(trim(country, ' '), '') AS given_country,
    nullif(lower(trim(neighborhood, ' ')), '') AS given_neighborhood,
    nullif(heating_name, '') AS given_heating,
    if(min_surface IS NULL OR surface_m2 BETWEEN min_surface AND max_surface,
       nullif(surface_m2, 9999), NULL) AS given_surface,
    if(num_rooms > max_rooms, NULL, num_rooms) AS given_rooms,
    if(regexp_full_match(price_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
       AND isfinite(try_cast(price_text AS DOUBLE)),
       try_cast(price_text AS DOUBLE), NULL) AS stated_price,
    if(stated_price >= 1000, stated_price, NULL) AS given_price,
    MAP {'9999-99-99': 'YYYY-MM-DD', '99/99/9999': 'DD/MM/YYYY',
         '99.99.9999': 'DD.MM.YYYY', '99-99-9999': 'DD-MM-YYYY'}[date_shape] AS date_format,
    if(date_format IS NOT NULL AND listing_date NOT LIKE '%0000%',
       try_strptime(listing_date, ['%d/%m/%Y', '%d.%m.%Y', '%d-%m-%Y', '%Y-%m-%d'])::DATE,
       NULL) AS given_date,
    MAP {'yes': 'YES', '1': 'YES', 'no': 'NO', '0': 'NO'}[answer] AS given_parking,
    if(regexp_full_match(rating, '[A-G]'), rating, NULL) AS given_rating,
    nullif(nullif(rating, ''), 'UNKNOWN') AS stated_rating,
    CASE
        WHEN year_built IS NULL OR year_built < 1990 THEN 'before-1990'
        WHEN year_built < 2000 THEN '1990-1999'
        WHEN year_built < 2010 THEN '2000-2009'
        WHEN year_built < 2020 THEN '2010-2019'
        ELSE '2020+'
    END AS year_range,
    CASE
        WHEN surface_m2 IS NULL OR surface_m2 <= 50 THEN 'small'
        WHEN surface_m2 <= 100 THEN 'medium'
        WHEN surface_m2 <= 150 THEN 'medium-large'
        ELSE 'large'
    END AS surface_range
FROM trimmed
LEFT JOIN limits USING (type_name)
