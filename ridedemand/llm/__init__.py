"""LLM training data preparation: filtering, deduplication, mixing and packing.

The rest of the library does not depend on this package.
"""
