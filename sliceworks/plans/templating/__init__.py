"""Date macros, variables and command templates."""
