"""Models that transform the two raw tables into the school proficiency mart."""
