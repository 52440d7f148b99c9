"""Pool, queue and worker utilization."""
