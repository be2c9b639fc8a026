-- Each month's top five categories with months in America/Los_Angeles local time.
WITH reviews AS (SELECT DISTINCT * FROM raw_reviews),
paths AS (SELECT asin, unnest(categories) AS path FROM raw_metadata),
labels AS (SELECT asin, unnest(path) AS category FROM paths WHERE path IS NOT NULL),
bridge AS (SELECT DISTINCT asin, category FROM labels),
zoned AS (
  SELECT r.*, timezone('America/Los_Angeles', to_timestamp(r.unixReviewTime)) AS local_time FROM reviews r),
monthly AS (
  SELECT CAST(year(z.local_time) AS INTEGER) AS year, CAST(month(z.local_time) AS INTEGER) AS month, b.category,
         count(DISTINCT z.asin) AS total_sold_products,
         avg(z.overall) AS average_rating
  FROM zoned z JOIN bridge b ON z.asin = b.asin
  GROUP BY 1, 2, 3)
SELECT year, month, category, total_sold_products, average_rating FROM monthly
QUALIFY rank() OVER (PARTITION BY year, month ORDER BY total_sold_products DESC) <= 5
