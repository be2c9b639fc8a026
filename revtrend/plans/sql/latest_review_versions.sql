-- The latest version of each reviewer's review of a product; ties all kept.
WITH reviews AS (SELECT DISTINCT * FROM raw_reviews)
SELECT reviewerID, asin, reviewerName, helpful, reviewText, overall, summary, unixReviewTime, reviewTime
FROM reviews WHERE reviewerID IS NOT NULL AND asin IS NOT NULL
QUALIFY unixReviewTime IS NOT DISTINCT FROM max(unixReviewTime) OVER (PARTITION BY reviewerID, asin)
