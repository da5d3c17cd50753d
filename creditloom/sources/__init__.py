"""Source extract readers and table storage."""
