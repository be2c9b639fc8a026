-- Deduplicated reviews narrowed to product, event time and rating.
WITH reviews AS (SELECT DISTINCT * FROM raw_reviews)
SELECT r.asin, make_timestamp(r.unixReviewTime * 1000000) AS reviewTimestamp, r.overall AS rating FROM reviews r
