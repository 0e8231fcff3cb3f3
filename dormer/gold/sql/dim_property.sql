SELECT rank() OVER (ORDER BY member) AS property_key, member.*
FROM (
    SELECT DISTINCT
        struct_pack(property_type, condition, heating_type, parking, energy_rating) AS member
    FROM silver_archive
)
