"""Book reception analytics."""
