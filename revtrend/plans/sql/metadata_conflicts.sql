-- Products with more than one distinct record.
WITH meta AS (SELECT DISTINCT asin, brand, categories, description, imUrl, price, related, title FROM raw_metadata)
SELECT asin, count(*) AS versions, count(DISTINCT price) AS prices,
       count(DISTINCT categories) + max(CASE WHEN categories IS NULL THEN 1 ELSE 0 END) AS category_sets
FROM meta WHERE asin IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
