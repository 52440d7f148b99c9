"""Reports and audits on the attempt log."""
