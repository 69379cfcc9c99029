"""Request and response processing for the remote services."""
