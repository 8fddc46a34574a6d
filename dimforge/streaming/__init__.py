"""Structured Streaming versions of the activity, metric-array and box-score
jobs."""
