"""Explicit schemas and readers for result pages, raw offers and lookup tables."""
