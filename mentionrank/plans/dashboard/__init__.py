"""Jobs that produce the dashboard's data."""
