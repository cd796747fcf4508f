"""Preparing training text for language models: filters, near-duplicates, privacy, mixing and tokens."""
