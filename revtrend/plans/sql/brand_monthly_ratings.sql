-- Each month's top five brands by distinct products reviewed, ties kept.
WITH reviews AS (SELECT DISTINCT * FROM raw_reviews),
brands AS (SELECT DISTINCT asin, brand FROM raw_metadata WHERE asin IS NOT NULL AND brand IS NOT NULL),
monthly AS (
  SELECT CAST(year(make_timestamp(r.unixReviewTime * 1000000)) AS INTEGER) AS year, CAST(month(make_timestamp(r.unixReviewTime * 1000000)) AS INTEGER) AS month, b.brand,
         count(DISTINCT r.asin) AS products,
         avg(r.overall) AS average_rating
  FROM reviews r JOIN brands b ON r.asin = b.asin
  GROUP BY 1, 2, 3)
SELECT year, month, brand, products, average_rating FROM monthly
QUALIFY rank() OVER (PARTITION BY year, month ORDER BY products DESC) <= 5
