"""Sensor readiness checks for feeds, files and tasks."""
