"""Data sources and sinks: input tables, delivered files, the warehouse and scratch storage."""
