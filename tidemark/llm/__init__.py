"""Operators for preparing training text: cleaning, deduplication, encoding, packing, search."""
