-- Review rows delivered two or more times.
SELECT reviewerID, asin, unixReviewTime, overall, count(*) AS copies
FROM raw_reviews
GROUP BY reviewerID, asin, reviewerName, helpful, reviewText, overall, summary, unixReviewTime, reviewTime
HAVING count(*) >= 2
