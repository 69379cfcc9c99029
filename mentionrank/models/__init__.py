"""Models trained on posts and mention counts."""
