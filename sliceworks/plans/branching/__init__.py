"""Branching, merging and user-defined functions."""
