"""ISBN discovery from web crawls and metadata enrichment."""
