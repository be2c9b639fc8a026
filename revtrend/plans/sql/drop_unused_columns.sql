-- Raw product rows without the sales rank.
SELECT asin, brand, categories, description, imUrl, price, related, title FROM raw_metadata
