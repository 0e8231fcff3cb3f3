SELECT rank() OVER (ORDER BY member) AS location_key, member.*
FROM (SELECT DISTINCT struct_pack(country, city, neighborhood) AS member FROM silver_archive)
