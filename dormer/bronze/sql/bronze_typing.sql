SELECT * EXCLUDE (corrupt_line, file_name)
FROM (${typed_lines})
WHERE corrupt_line IS NULL
