"""Catch-up, backfill and triggered runs."""
