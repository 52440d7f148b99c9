"""Values and object URIs passed between tasks."""
