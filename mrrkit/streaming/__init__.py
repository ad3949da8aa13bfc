"""Streaming and incremental upkeep of reports and stored tables."""
