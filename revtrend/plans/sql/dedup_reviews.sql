-- Distinct review rows with their event time.
SELECT DISTINCT reviewerID, asin, reviewerName, helpful, reviewText, overall, summary, unixReviewTime, reviewTime,
       make_timestamp(unixReviewTime * 1000000) AS reviewTimestamp
FROM raw_reviews
