-- Products holding at least one percent of the deduplicated reviews with a product.
WITH reviews AS (SELECT DISTINCT * FROM raw_reviews),
keyed AS (SELECT asin FROM reviews WHERE asin IS NOT NULL),
shares AS (SELECT asin, count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM keyed) AS share FROM keyed GROUP BY 1)
SELECT asin, share FROM shares WHERE share >= 0.01
