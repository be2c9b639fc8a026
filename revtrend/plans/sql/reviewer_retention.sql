-- Share of each month's new reviewers who review in later months.
WITH active AS (
  SELECT DISTINCT reviewerID, year(t) * 12 + month(t) - 1 AS m
  FROM (SELECT reviewerID, make_timestamp(unixReviewTime * 1000000) AS t FROM raw_reviews WHERE reviewerID IS NOT NULL AND unixReviewTime IS NOT NULL)
), cohorts AS (SELECT reviewerID, min(m) AS cohort FROM active GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS n FROM cohorts GROUP BY 1)
SELECT CAST(cohort // 12 AS INTEGER), CAST(cohort % 12 + 1 AS INTEGER), CAST(m - cohort AS INTEGER), any_value(n), count(*), count(*) / any_value(n)
FROM active JOIN cohorts USING (reviewerID) JOIN sizes USING (cohort) GROUP BY cohort, m
