-- Distinct products per month and category (the exact value of the estimate).
WITH reviews AS (SELECT DISTINCT * FROM raw_reviews),
paths AS (SELECT asin, unnest(categories) AS path FROM raw_metadata),
labels AS (SELECT asin, unnest(path) AS category FROM paths WHERE path IS NOT NULL),
bridge AS (SELECT DISTINCT asin, category FROM labels)
SELECT CAST(year(make_timestamp(r.unixReviewTime * 1000000)) AS INTEGER) AS year, CAST(month(make_timestamp(r.unixReviewTime * 1000000)) AS INTEGER) AS month, b.category, CAST(count(DISTINCT r.asin) AS DOUBLE) AS approx_products
FROM reviews r JOIN bridge b ON r.asin = b.asin
GROUP BY 1, 2, 3
