-- Joined reviews and mean rating of each category over a month and the two before it.
WITH reviews AS (SELECT DISTINCT * FROM raw_reviews),
paths AS (SELECT asin, unnest(categories) AS path FROM raw_metadata),
labels AS (SELECT asin, unnest(path) AS category FROM paths WHERE path IS NOT NULL),
bridge AS (SELECT DISTINCT asin, category FROM labels),
joined AS (
  SELECT CAST(year(make_timestamp(r.unixReviewTime * 1000000)) AS INTEGER) AS year, CAST(month(make_timestamp(r.unixReviewTime * 1000000)) AS INTEGER) AS month, b.category, r.overall
  FROM reviews r JOIN bridge b ON r.asin = b.asin
  WHERE r.unixReviewTime IS NOT NULL),
cells AS (SELECT DISTINCT year, month, category FROM joined)
SELECT c.year, c.month, c.category,
       count(*) AS reviews_3m,
       avg(j.overall) AS average_rating_3m
FROM cells c JOIN joined j
  ON j.category IS NOT DISTINCT FROM c.category
 AND (j.year * 12 + j.month) BETWEEN (c.year * 12 + c.month - 2) AND (c.year * 12 + c.month)
GROUP BY 1, 2, 3
