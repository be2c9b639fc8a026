-- Distinct product and category label pairs over every label of every non-null path.
WITH paths AS (SELECT asin, unnest(categories) AS path FROM raw_metadata),
labels AS (SELECT asin, unnest(path) AS category FROM paths WHERE path IS NOT NULL),
bridge AS (SELECT DISTINCT asin, category FROM labels)
SELECT asin, category FROM bridge
