-- The ten most recent rows of the dated report.
WITH reviews AS (SELECT DISTINCT * FROM raw_reviews),
paths AS (SELECT asin, unnest(categories) AS path FROM raw_metadata),
labels AS (SELECT asin, unnest(path) AS category FROM paths WHERE path IS NOT NULL),
bridge AS (SELECT DISTINCT asin, category FROM labels),
monthly AS (
  SELECT CAST(year(make_timestamp(r.unixReviewTime * 1000000)) AS INTEGER) AS year, CAST(month(make_timestamp(r.unixReviewTime * 1000000)) AS INTEGER) AS month, b.category,
         count(DISTINCT r.asin) AS total_sold_products,
         avg(r.overall) AS average_rating
  FROM reviews r JOIN bridge b ON r.asin = b.asin
  GROUP BY 1, 2, 3),
top AS (SELECT * FROM monthly QUALIFY rank() OVER (PARTITION BY year, month ORDER BY total_sold_products DESC) <= 5)
SELECT year, month, category, total_sold_products, average_rating FROM top
WHERE year IS NOT NULL AND month IS NOT NULL
ORDER BY year DESC, month DESC, total_sold_products DESC, category ASC NULLS LAST
LIMIT 10
