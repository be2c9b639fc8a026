-- Labels that differ from another label only by case or surrounding blanks.
WITH paths AS (SELECT asin, unnest(categories) AS path FROM raw_metadata),
labels AS (SELECT asin, unnest(path) AS label FROM paths WHERE path IS NOT NULL),
per AS (SELECT label, count(DISTINCT asin) AS products FROM labels WHERE label IS NOT NULL GROUP BY 1),
f AS (SELECT label, lower(regexp_replace(label, '^\s+|\s+$', '', 'g')) AS folded, products FROM per)
SELECT label, folded, products FROM f QUALIFY count(*) OVER (PARTITION BY folded) >= 2
