"""Helpers that build row-level Spark column expressions."""
