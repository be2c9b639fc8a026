-- Raw reviews with the event time appended.
SELECT *, make_timestamp(unixReviewTime * 1000000) AS reviewTimestamp FROM raw_reviews
