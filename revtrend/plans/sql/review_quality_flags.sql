-- Deduplicated reviews with at least one quality flag.
WITH reviews AS (SELECT DISTINCT * FROM raw_reviews),
known AS (SELECT DISTINCT asin FROM raw_metadata WHERE asin IS NOT NULL),
flags AS (
  SELECT r.reviewerID, r.asin, r.unixReviewTime, r.overall,
         (r.overall IS NULL OR r.overall NOT IN (1.0, 2.0, 3.0, 4.0, 5.0)) AS bad_rating,
         (r.reviewTime IS DISTINCT FROM strftime(make_timestamp(r.unixReviewTime * 1000000), '%m %-d, %Y')) AS time_text_mismatch,
         (k.asin IS NULL) AS unknown_product,
         (r.reviewText IS NULL OR regexp_matches(r.reviewText, '^\s*$')) AS empty_text
  FROM reviews r LEFT JOIN known k ON r.asin = k.asin)
SELECT * FROM flags WHERE bad_rating OR time_text_mismatch OR unknown_product OR empty_text
