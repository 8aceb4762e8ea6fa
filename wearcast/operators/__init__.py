"""Standalone DataFrame transformations."""
