"""The queries. Each module holds DataFrame functions and ``run_*(spark, data_dir)`` jobs that
apply them to a folder of raw tables (``raw_reviews``, ``raw_metadata``, ``feed_lines``)."""
