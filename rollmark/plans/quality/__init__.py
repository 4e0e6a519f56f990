"""Data quality rules for the models and post-build verification."""
