"""Reusable DataFrame operators: dedup, the category bridge, ranking and monthly totals."""
