"""Input diagnostics: rows excluded from the mart, join key mismatches and year-over-year drift."""
