-- Joined reviews of each category counted by star rating.
WITH reviews AS (SELECT DISTINCT * FROM raw_reviews),
paths AS (SELECT asin, unnest(categories) AS path FROM raw_metadata),
labels AS (SELECT asin, unnest(path) AS category FROM paths WHERE path IS NOT NULL),
bridge AS (SELECT DISTINCT asin, category FROM labels)
SELECT b.category,
       count(*) FILTER (WHERE r.overall = 1.0) AS stars_1,
       count(*) FILTER (WHERE r.overall = 2.0) AS stars_2,
       count(*) FILTER (WHERE r.overall = 3.0) AS stars_3,
       count(*) FILTER (WHERE r.overall = 4.0) AS stars_4,
       count(*) FILTER (WHERE r.overall = 5.0) AS stars_5,
       count(*) FILTER (WHERE r.overall IS NOT NULL AND r.overall NOT IN (1.0, 2.0, 3.0, 4.0, 5.0)) AS other_rating,
       count(*) FILTER (WHERE r.overall IS NULL) AS no_rating
FROM reviews r JOIN bridge b ON r.asin = b.asin
GROUP BY 1
