-- Each category over the whole history.
WITH reviews AS (SELECT DISTINCT * FROM raw_reviews),
paths AS (SELECT asin, unnest(categories) AS path FROM raw_metadata),
labels AS (SELECT asin, unnest(path) AS category FROM paths WHERE path IS NOT NULL),
bridge AS (SELECT DISTINCT asin, category FROM labels)
SELECT b.category, count(DISTINCT r.asin) AS products, count(*) AS reviews, avg(r.overall) AS average_rating,
       make_timestamp(min(r.unixReviewTime) * 1000000) AS first_review,
       make_timestamp(max(r.unixReviewTime) * 1000000) AS last_review
FROM reviews r JOIN bridge b ON r.asin = b.asin
GROUP BY 1
