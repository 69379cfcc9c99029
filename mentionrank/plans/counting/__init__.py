"""Jobs that count mentions in posts and process the counts reported by the service."""
