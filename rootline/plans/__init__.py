"""Scalable query plan helpers: size-aware checkpoints, and joins and windows that split hot keys."""
