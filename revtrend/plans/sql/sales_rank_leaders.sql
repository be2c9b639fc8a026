-- The ten best-ranked products of each sales-rank category, ties sharing a position.
WITH e AS (SELECT asin, unnest(salesRank) AS s FROM raw_metadata WHERE asin IS NOT NULL),
best AS (SELECT struct_extract(s, 'category') AS rank_category, asin, min(struct_extract(s, 'rank')) AS sales_rank
         FROM e WHERE struct_extract(s, 'category') IS NOT NULL AND struct_extract(s, 'rank') IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY rank_category ORDER BY sales_rank) AS INTEGER) AS position FROM best)
SELECT rank_category, asin, sales_rank, position FROM ranked WHERE position <= 10
