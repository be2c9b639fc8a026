-- Summed helpfulness votes per product and the helpful share.
WITH reviews AS (SELECT DISTINCT * FROM raw_reviews),
valid AS (SELECT asin, helpful[1] AS h, helpful[2] AS t FROM reviews
          WHERE asin IS NOT NULL AND len(helpful) = 2 AND helpful[1] IS NOT NULL AND helpful[2] IS NOT NULL)
SELECT asin, CAST(sum(h) AS BIGINT) AS helpful_votes, CAST(sum(t) AS BIGINT) AS total_votes,
       CASE WHEN sum(t) = 0 THEN NULL ELSE CAST(sum(h) AS DOUBLE) / CAST(sum(t) AS DOUBLE) END AS helpful_share
FROM valid GROUP BY 1
