-- Deduplicated reviews that join no category, by reason.
WITH reviews AS (SELECT DISTINCT * FROM raw_reviews),
paths AS (SELECT asin, unnest(categories) AS path FROM raw_metadata),
labels AS (SELECT asin, unnest(path) AS category FROM paths WHERE path IS NOT NULL),
bridge AS (SELECT DISTINCT asin, category FROM labels),
tagged AS (
  SELECT r.asin,
         CASE WHEN r.asin IS NULL THEN 'null_asin'
              WHEN r.asin NOT IN (SELECT asin FROM raw_metadata WHERE asin IS NOT NULL) THEN 'unknown_product'
              WHEN r.asin NOT IN (SELECT asin FROM bridge WHERE asin IS NOT NULL) THEN 'no_categories' END AS reason
  FROM reviews r),
reasons AS (SELECT * FROM (VALUES ('null_asin'), ('unknown_product'), ('no_categories')) t(reason))
SELECT s.reason, count(t.reason) AS reviews, count(DISTINCT t.asin) AS products
FROM reasons s LEFT JOIN tagged t ON t.reason = s.reason GROUP BY 1
