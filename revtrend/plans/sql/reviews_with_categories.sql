-- Each deduplicated review once per category of its product.
WITH reviews AS (SELECT DISTINCT * FROM raw_reviews),
paths AS (SELECT asin, unnest(categories) AS path FROM raw_metadata),
labels AS (SELECT asin, unnest(path) AS category FROM paths WHERE path IS NOT NULL),
bridge AS (SELECT DISTINCT asin, category FROM labels)
SELECT r.asin, make_timestamp(r.unixReviewTime * 1000000) AS reviewTimestamp, r.overall AS rating, b.category
FROM reviews r JOIN bridge b ON r.asin = b.asin
