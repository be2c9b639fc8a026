-- The raw review table as stored.
SELECT * FROM raw_reviews
