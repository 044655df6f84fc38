"""Analyses expressed as DataFrame transformations. Nothing here writes to the store."""
