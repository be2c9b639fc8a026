-- Weeks with far more reviews of a product than its usual week of the year before.
WITH reviews AS (
  SELECT asin, overall, CAST(make_timestamp(unixReviewTime * 1000000) AS DATE) AS day
  FROM (SELECT DISTINCT * FROM raw_reviews) WHERE asin IS NOT NULL AND unixReviewTime IS NOT NULL),
days AS (SELECT DISTINCT asin, day FROM reviews),
counted AS (
  SELECT d.asin, d.day,
         count(*) FILTER (r.day > d.day - 7) AS week_reviews,
         count(*) FILTER (r.day <= d.day - 7) / 52 AS usual_reviews,
         avg(r.overall) FILTER (r.day > d.day - 7) AS week_rating,
         avg(r.overall) FILTER (r.day <= d.day - 7) AS usual_rating
  FROM days d JOIN reviews r ON r.asin = d.asin AND r.day BETWEEN d.day - 370 AND d.day
  GROUP BY 1, 2)
SELECT * FROM counted WHERE week_reviews >= 5 AND week_reviews >= 5 * usual_reviews
