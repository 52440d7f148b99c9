"""In-place table maintenance."""
