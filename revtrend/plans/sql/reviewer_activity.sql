-- Each reviewer's reviews, products, mean rating and active period.
WITH reviews AS (SELECT DISTINCT * FROM raw_reviews)
SELECT reviewerID, count(*) AS reviews, count(DISTINCT asin) AS products, avg(overall) AS average_rating,
       make_timestamp(min(unixReviewTime) * 1000000) AS first_review,
       make_timestamp(max(unixReviewTime) * 1000000) AS last_review
FROM reviews WHERE reviewerID IS NOT NULL GROUP BY 1
