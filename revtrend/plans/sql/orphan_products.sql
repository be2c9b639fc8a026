-- Products with a record and no review.
SELECT DISTINCT asin FROM raw_metadata
WHERE asin IS NOT NULL AND asin NOT IN (SELECT asin FROM raw_reviews WHERE asin IS NOT NULL)
