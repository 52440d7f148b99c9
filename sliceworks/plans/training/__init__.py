"""Loading, exporting and publishing the trainee table."""
