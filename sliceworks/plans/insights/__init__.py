"""Approximate statistics and predictive models for the attempt log."""
