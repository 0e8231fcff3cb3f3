-- The one raw row of each listing that silver is made from, with its stand-ins.
SELECT *
FROM (${with_stand_ins})
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY ${version_precedence}) = 1
