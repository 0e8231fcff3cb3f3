WITH RECURSIVE signed AS (
    SELECT DISTINCT
        listing_id,
        (city_name, given_neighborhood, surface_m2, floor, year_built, given_price) AS signature
    FROM (${readings})
    WHERE listing_id NOTNULL AND city_name != '' AND given_neighborhood NOTNULL
        AND surface_m2 != 9999 AND floor NOTNULL AND year_built NOTNULL AND given_price NOTNULL
),
spokes AS (
    SELECT listing_id, min(listing_id) OVER (PARTITION BY signature) AS hub
    FROM signed
    QUALIFY hub != listing_id
),
links (one, other) AS (SELECT listing_id, hub FROM spokes UNION SELECT hub, listing_id FROM spokes),
reached (listing_id, origin) AS (
    SELECT hub, hub FROM spokes
    UNION
    SELECT other, origin FROM reached JOIN links ON one = listing_id WHERE other > origin
)
SELECT listing_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY listing_id
