"""Reading and writing tables: Parquet, CSV, file counts, atomic replacement, filesystem helpers."""
