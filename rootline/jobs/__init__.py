"""Batch jobs: each reads from the given paths and publishes its output tables atomically."""
