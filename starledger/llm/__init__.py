"""Corpus operators for preparing training text: counting, cleaning, deduplicating, mixing, encoding."""
