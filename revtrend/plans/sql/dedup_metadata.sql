-- Distinct product rows, sales rank left out.
SELECT DISTINCT asin, brand, categories, description, imUrl, price, related, title FROM raw_metadata
