-- Per-product monthly rating totals.
WITH reviews AS (SELECT DISTINCT * FROM raw_reviews)
SELECT r.asin, CAST(year(make_timestamp(r.unixReviewTime * 1000000)) AS INTEGER) AS year, CAST(month(make_timestamp(r.unixReviewTime * 1000000)) AS INTEGER) AS month, count(*) AS reviews, count(r.overall) AS rated, sum(r.overall) AS rating_sum
FROM reviews r WHERE r.asin IS NOT NULL GROUP BY 1, 2, 3
