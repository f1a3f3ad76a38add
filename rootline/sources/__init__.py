"""Readers that turn logs, raw keyed records, text lines and foreign keys into typed rows."""
