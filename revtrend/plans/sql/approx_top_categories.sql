-- Each month's top five categories by distinct products (raw reviews need no dedup for this), with rank.
WITH paths AS (SELECT asin, unnest(categories) AS path FROM raw_metadata),
labels AS (SELECT asin, unnest(path) AS category FROM paths WHERE path IS NOT NULL),
bridge AS (SELECT DISTINCT asin, category FROM labels),
monthly AS (
  SELECT CAST(year(make_timestamp(r.unixReviewTime * 1000000)) AS INTEGER) AS year, CAST(month(make_timestamp(r.unixReviewTime * 1000000)) AS INTEGER) AS month, b.category, CAST(count(DISTINCT r.asin) AS DOUBLE) AS approx_products
  FROM raw_reviews r JOIN bridge b ON r.asin = b.asin
  GROUP BY 1, 2, 3),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY year, month ORDER BY approx_products DESC) AS INTEGER) AS rank FROM monthly)
SELECT * FROM ranked WHERE rank <= 5
