-- Each year's top five categories by distinct products reviewed, ties kept.
WITH reviews AS (SELECT DISTINCT * FROM raw_reviews),
paths AS (SELECT asin, unnest(categories) AS path FROM raw_metadata),
labels AS (SELECT asin, unnest(path) AS category FROM paths WHERE path IS NOT NULL),
bridge AS (SELECT DISTINCT asin, category FROM labels),
yearly AS (
  SELECT CAST(year(make_timestamp(r.unixReviewTime * 1000000)) AS INTEGER) AS year, b.category,
         count(DISTINCT r.asin) AS total_sold_products,
         avg(r.overall) AS average_rating
  FROM reviews r JOIN bridge b ON r.asin = b.asin
  GROUP BY 1, 2)
SELECT year, category, total_sold_products, average_rating FROM yearly
QUALIFY rank() OVER (PARTITION BY year ORDER BY total_sold_products DESC) <= 5
