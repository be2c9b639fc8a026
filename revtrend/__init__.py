"""revtrend: product-review analytics on Spark.

Lands review and product feeds as Parquet, removes exact repeat rows, flattens product category
lists, and ranks each month's categories by the number of distinct products reviewed, with
their average rating; plus the reports, audits, streaming jobs, graphs and models around it.
"""
