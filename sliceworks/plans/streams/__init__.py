"""Streaming jobs that replay historical data."""
