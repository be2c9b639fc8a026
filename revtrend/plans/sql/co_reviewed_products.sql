-- Products that at least two reviewers have both reviewed.
WITH r AS (SELECT DISTINCT reviewerID, asin FROM raw_reviews WHERE reviewerID IS NOT NULL AND asin IS NOT NULL),
n AS (SELECT asin, count(*) AS n FROM r GROUP BY 1),
p AS (SELECT a.asin AS asin_a, b.asin AS asin_b, count(*) AS shared FROM r a JOIN r b ON a.reviewerID = b.reviewerID AND a.asin < b.asin GROUP BY 1, 2 HAVING count(*) > 1)
SELECT asin_a, asin_b, shared, shared / (x.n + y.n - shared) FROM p JOIN n x ON x.asin = asin_a JOIN n y ON y.asin = asin_b
