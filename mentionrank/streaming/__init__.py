"""The speed layer: Structured Streaming jobs that keep stored tables up to date."""
