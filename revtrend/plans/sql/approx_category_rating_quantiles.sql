-- Each category's rated reviews and the ratings at sorted positions ceil(0.5 n) and ceil(0.9 n).
WITH reviews AS (SELECT DISTINCT * FROM raw_reviews),
paths AS (SELECT asin, unnest(categories) AS path FROM raw_metadata),
labels AS (SELECT asin, unnest(path) AS category FROM paths WHERE path IS NOT NULL),
bridge AS (SELECT DISTINCT asin, category FROM labels),
ranked AS (
  SELECT b.category, r.overall,
         row_number() OVER (PARTITION BY b.category ORDER BY r.overall) AS pos,
         count(*) OVER (PARTITION BY b.category) AS n
  FROM reviews r JOIN bridge b ON r.asin = b.asin
  WHERE r.overall IS NOT NULL)
SELECT category, max(n) AS rated,
       max(overall) FILTER (WHERE pos = CAST(ceil(0.5 * n) AS BIGINT)) AS median,
       max(overall) FILTER (WHERE pos = CAST(ceil(0.9 * n) AS BIGINT)) AS p90
FROM ranked GROUP BY category
