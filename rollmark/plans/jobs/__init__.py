"""Idempotent batch jobs that write to a warehouse. Rerunning an interrupted job produces the same tables."""
