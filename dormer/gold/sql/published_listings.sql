-- Every fact row with the attributes of all three dimensions.
SELECT *
FROM mart_fact
LEFT JOIN mart_location USING (location_key)
LEFT JOIN mart_property USING (property_key)
LEFT JOIN (SELECT * EXCLUDE (listing_date) FROM mart_date) USING (date_key)
