"""Sources and sinks: stored tables, CSV and text, databases, files and object stores, and HTTP."""
