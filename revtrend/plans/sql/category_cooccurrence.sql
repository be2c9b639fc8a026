-- Products carrying each pair of different labels.
WITH paths AS (SELECT asin, unnest(categories) AS path FROM raw_metadata),
labels AS (SELECT asin, unnest(path) AS category FROM paths WHERE path IS NOT NULL),
bridge AS (SELECT DISTINCT asin, category FROM labels),
b AS (SELECT * FROM bridge WHERE asin IS NOT NULL AND category IS NOT NULL)
SELECT x.category AS category_a, y.category AS category_b, count(*) AS products
FROM b x JOIN b y ON x.asin = y.asin AND x.category < y.category
GROUP BY 1, 2
