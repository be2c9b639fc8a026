-- Epoch seconds and their UTC calendar year.
SELECT unixReviewTime, CAST(year(make_timestamp(unixReviewTime * 1000000)) AS INTEGER) AS year FROM raw_reviews
