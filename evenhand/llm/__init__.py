"""Preparing language-model training text: deduplication, quality, mixing, packing, web-page cleaning."""
