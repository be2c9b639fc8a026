-- Distinct related-product links with their relation.
WITH e AS (
  SELECT asin, 'also_bought' AS relation, unnest(related.also_bought) AS related_asin FROM raw_metadata WHERE asin IS NOT NULL
  UNION ALL SELECT asin, 'also_viewed', unnest(related.also_viewed) FROM raw_metadata WHERE asin IS NOT NULL
  UNION ALL SELECT asin, 'bought_together', unnest(related.bought_together) FROM raw_metadata WHERE asin IS NOT NULL
  UNION ALL SELECT asin, 'buy_after_viewing', unnest(related.buy_after_viewing) FROM raw_metadata WHERE asin IS NOT NULL)
SELECT DISTINCT asin, related_asin, relation FROM e WHERE related_asin IS NOT NULL
