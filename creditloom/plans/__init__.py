"""Batch jobs that read tables, apply operators and write the results. All are safe to rerun."""
