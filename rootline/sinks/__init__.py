"""Sinks that commit output atomically. Existing output is never overwritten or deleted."""
