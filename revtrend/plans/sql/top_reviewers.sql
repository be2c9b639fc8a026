-- The twenty reviewers with the most distinct products reviewed, ties kept.
WITH reviews AS (SELECT DISTINCT * FROM raw_reviews),
per AS (SELECT reviewerID, count(DISTINCT asin) AS products FROM reviews
        WHERE reviewerID IS NOT NULL AND asin IS NOT NULL GROUP BY 1),
ranked AS (SELECT reviewerID, products, CAST(rank() OVER (ORDER BY products DESC) AS INTEGER) AS rank FROM per)
SELECT reviewerID, products, rank FROM ranked WHERE rank <= 20
