-- Each non-null category path of each distinct product row, with its position.
WITH meta AS (SELECT DISTINCT asin, brand, categories, description, imUrl, price, related, title FROM raw_metadata),
z AS (SELECT asin, unnest(categories) AS path, unnest(range(len(categories))) AS pos FROM meta)
SELECT asin, CAST(pos AS INTEGER) AS position, path FROM z WHERE path IS NOT NULL
