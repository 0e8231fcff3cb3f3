WITH incoming AS MATERIALIZED (${silver_listings})
SELECT *, if(listing_id IN (SELECT listing_id FROM silver_archive), 'updated', 'inserted') AS action
FROM incoming
UNION ALL
SELECT *, 'kept' FROM silver_archive ANTI JOIN incoming USING (listing_id)
