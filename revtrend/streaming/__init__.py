"""Structured Streaming jobs: file-stream ingest, whole-history dedup, keyed upserts, the
streaming ranking, feed quarantine and the product catalog."""
