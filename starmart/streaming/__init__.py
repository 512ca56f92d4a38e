"""Structured Streaming loaders and incrementally maintained tables."""
