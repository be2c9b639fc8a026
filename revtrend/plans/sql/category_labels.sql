-- Every label of every non-null path of every raw product row.
WITH paths AS (SELECT asin, unnest(categories) AS path FROM raw_metadata)
SELECT asin, unnest(path) AS category FROM paths WHERE path IS NOT NULL
