"""Structured Streaming jobs.

Each job takes a streaming DataFrame, an output and a checkpoint location, and returns the started query.
Without an ``interval`` it processes all available data and stops; with one it keeps running.
"""
