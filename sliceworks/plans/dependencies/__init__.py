"""Task and DAG dependency graphs."""
