-- Products reviewed for the first time, and all products reviewed, per month.
WITH presence AS (
  SELECT DISTINCT r.asin, CAST(year(make_timestamp(r.unixReviewTime * 1000000)) AS INTEGER) AS year, CAST(month(make_timestamp(r.unixReviewTime * 1000000)) AS INTEGER) AS month FROM raw_reviews r
  WHERE r.asin IS NOT NULL AND r.unixReviewTime IS NOT NULL),
firsts AS (SELECT asin, min(year * 12 + month) AS f FROM presence GROUP BY 1)
SELECT p.year, p.month, count(*) FILTER (WHERE p.year * 12 + p.month = f.f) AS new_products, count(*) AS active_products
FROM presence p JOIN firsts f ON p.asin = f.asin GROUP BY 1, 2
