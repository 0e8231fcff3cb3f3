SELECT
    bronze NOTNULL AS in_bronze,
    silver NOTNULL AS in_silver,
    gold NOTNULL AS in_gold,
    count(*) AS listings,
    coalesce(sum(bronze), 0)::BIGINT AS bronze_rows,
    coalesce(sum(silver), 0)::BIGINT AS silver_rows,
    coalesce(sum(gold), 0)::BIGINT AS gold_rows,
    count(*) FILTER (silver > 1 OR gold > 1) AS multiplied
FROM (SELECT listing_id, count(*) AS bronze FROM raw_listings GROUP BY ALL)
FULL JOIN (SELECT listing_id, count(*) AS silver FROM silver_archive GROUP BY ALL)
    USING (listing_id)
FULL JOIN (SELECT listing_id, count(*) AS gold FROM mart_fact GROUP BY ALL)
    USING (listing_id)
WHERE listing_id IS NOT NULL
GROUP BY ALL
