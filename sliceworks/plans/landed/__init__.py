"""Reading and loading landed files."""
