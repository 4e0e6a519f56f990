"""Standalone queries that answer common analyst questions about a data directory."""
