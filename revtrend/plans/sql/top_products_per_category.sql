-- Each category's ten most reviewed products, ties kept.
WITH reviews AS (SELECT DISTINCT * FROM raw_reviews),
paths AS (SELECT asin, unnest(categories) AS path FROM raw_metadata),
labels AS (SELECT asin, unnest(path) AS category FROM paths WHERE path IS NOT NULL),
bridge AS (SELECT DISTINCT asin, category FROM labels),
per AS (
  SELECT b.category, r.asin, count(*) AS reviews, avg(r.overall) AS average_rating
  FROM reviews r JOIN bridge b ON r.asin = b.asin
  GROUP BY 1, 2),
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY reviews DESC) AS INTEGER) AS rank FROM per)
SELECT category, asin, reviews, average_rating, rank FROM ranked WHERE rank <= 10
