-- Every arriving review row counted in its event-time month, copies included.
SELECT CAST(year(make_timestamp(unixReviewTime * 1000000)) AS INTEGER) AS year,
       CAST(month(make_timestamp(unixReviewTime * 1000000)) AS INTEGER) AS month,
       count(*) AS rows
FROM raw_reviews GROUP BY 1, 2
