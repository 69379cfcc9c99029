"""I/O for input tables, the data lake, exchange formats and remote services."""
