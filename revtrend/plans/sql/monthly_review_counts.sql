-- Reviews, distinct products, distinct reviewers and mean rating per month.
WITH reviews AS (SELECT DISTINCT * FROM raw_reviews)
SELECT CAST(year(make_timestamp(r.unixReviewTime * 1000000)) AS INTEGER) AS year, CAST(month(make_timestamp(r.unixReviewTime * 1000000)) AS INTEGER) AS month, count(*) AS reviews, count(DISTINCT r.asin) AS products,
       count(DISTINCT r.reviewerID) AS reviewers, avg(r.overall) AS average_rating
FROM reviews r GROUP BY 1, 2
