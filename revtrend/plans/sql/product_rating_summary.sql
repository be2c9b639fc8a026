-- Each reviewed product over its whole history.
WITH reviews AS (SELECT DISTINCT * FROM raw_reviews),
per AS (SELECT asin, count(*) AS reviews, count(overall) AS rated, avg(overall) AS average_rating,
               min(unixReviewTime) AS f, max(unixReviewTime) AS l
        FROM reviews WHERE asin IS NOT NULL GROUP BY 1)
SELECT asin, reviews, rated, average_rating, make_timestamp(f * 1000000) AS first_review,
       make_timestamp(l * 1000000) AS last_review,
       asin IN (SELECT asin FROM raw_metadata WHERE asin IS NOT NULL) AS has_record
FROM per
