-- Epoch seconds and their UTC calendar month.
SELECT unixReviewTime, CAST(month(make_timestamp(unixReviewTime * 1000000)) AS INTEGER) AS month FROM raw_reviews
