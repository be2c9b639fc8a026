-- Reviews rolled up the category tree: every prefix of every category list is a node.
WITH reviews AS (SELECT DISTINCT * FROM raw_reviews),
paths AS (SELECT asin, unnest(categories) AS path FROM raw_metadata WHERE asin IS NOT NULL),
nodes AS (SELECT DISTINCT asin, path[1:k] AS path FROM (SELECT asin, path, unnest(range(1, len(path) + 1)) AS k FROM paths WHERE path IS NOT NULL))
SELECT path, CAST(len(path) AS INTEGER), count(DISTINCT asin), count(*), avg(overall) FROM reviews JOIN nodes USING (asin) GROUP BY path
