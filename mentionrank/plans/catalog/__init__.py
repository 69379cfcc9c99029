"""Jobs that build the catalog of search keys from metadata records."""
