-- Epoch seconds and the instant they name.
SELECT unixReviewTime, make_timestamp(unixReviewTime * 1000000) AS reviewTimestamp FROM raw_reviews
