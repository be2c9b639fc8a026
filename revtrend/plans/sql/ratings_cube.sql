-- Products, reviewers and ratings for every combination of year, category and brand, with all subtotals.
WITH reviews AS (SELECT row_number() OVER () AS id, asin, reviewerID, overall, CAST(year(make_timestamp(unixReviewTime * 1000000)) AS INTEGER) AS year FROM (SELECT DISTINCT * FROM raw_reviews)),
paths AS (SELECT asin, unnest(categories) AS path FROM raw_metadata WHERE asin IS NOT NULL),
categories AS (SELECT DISTINCT asin, unnest(path) AS category FROM paths WHERE path IS NOT NULL),
brands AS (SELECT DISTINCT asin, brand FROM raw_metadata WHERE asin IS NOT NULL AND brand IS NOT NULL),
rows AS (
  SELECT '' AS labels, reviews.*, NULL AS category, NULL AS brand FROM reviews
  UNION ALL SELECT 'category', reviews.*, category, NULL FROM reviews JOIN categories USING (asin)
  UNION ALL SELECT 'brand', reviews.*, NULL, brand FROM reviews JOIN brands USING (asin)
  UNION ALL SELECT 'category+brand', reviews.*, category, brand FROM reviews JOIN categories USING (asin) JOIN brands USING (asin)),
levels AS (
  SELECT CASE WHEN labels = '' THEN 'total' ELSE labels END AS level, NULL AS y, * FROM rows
  UNION ALL SELECT CASE WHEN labels = '' THEN 'year' ELSE 'year+' || labels END, year, * FROM rows)
SELECT level, y, category, brand, count(DISTINCT asin), count(DISTINCT reviewerID), count(*), avg(overall) FROM levels GROUP BY ALL
