"""Batch jobs that persist their results: the full rebuild, dashboard refresh and incremental loads."""
