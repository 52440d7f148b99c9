"""Listing and transferring stored objects."""
