-- How many distinct products list each product as also bought, and whether it has reviews.
WITH e AS (
  SELECT DISTINCT asin, related_asin FROM (
    SELECT asin, unnest(related.also_bought) AS related_asin FROM raw_metadata WHERE asin IS NOT NULL)
  WHERE related_asin IS NOT NULL AND related_asin <> asin)
SELECT related_asin, count(*) AS listed_by,
       related_asin IN (SELECT asin FROM raw_reviews WHERE asin IS NOT NULL) AS reviewed
FROM e GROUP BY 1
