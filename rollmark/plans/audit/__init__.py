"""Internal consistency checks for a build: layers, join keys, the universe, tiers and weighted means."""
