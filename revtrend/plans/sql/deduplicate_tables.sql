-- Row counts of the landed review and product tables before and after dedup.
SELECT 'reviews' AS "table",
       (SELECT count(*) FROM raw_reviews) AS rows_before,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_reviews)) AS rows_after
UNION ALL
SELECT 'metadata',
       (SELECT count(*) FROM raw_metadata),
       (SELECT count(*) FROM (SELECT DISTINCT asin, brand, categories, description, imUrl, price, related, title FROM raw_metadata))
