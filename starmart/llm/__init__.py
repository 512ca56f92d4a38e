"""Preparation of language-model training text: scoring, filtering, deduplication, mixing and sharding."""
