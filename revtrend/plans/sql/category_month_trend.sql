-- Each category's monthly distinct-product count against the calendar month before.
WITH reviews AS (SELECT DISTINCT * FROM raw_reviews),
paths AS (SELECT asin, unnest(categories) AS path FROM raw_metadata),
labels AS (SELECT asin, unnest(path) AS category FROM paths WHERE path IS NOT NULL),
bridge AS (SELECT DISTINCT asin, category FROM labels),
monthly AS (
  SELECT CAST(year(make_timestamp(r.unixReviewTime * 1000000)) AS INTEGER) AS year, CAST(month(make_timestamp(r.unixReviewTime * 1000000)) AS INTEGER) AS month, b.category, count(DISTINCT r.asin) AS total_sold_products
  FROM reviews r JOIN bridge b ON r.asin = b.asin
  WHERE r.unixReviewTime IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT m.year, m.month, m.category, m.total_sold_products,
       coalesce(p.total_sold_products, 0) AS previous_products,
       m.total_sold_products - coalesce(p.total_sold_products, 0) AS change
FROM monthly m LEFT JOIN monthly p
  ON p.category IS NOT DISTINCT FROM m.category AND p.year * 12 + p.month = m.year * 12 + m.month - 1
