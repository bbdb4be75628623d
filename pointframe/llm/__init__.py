"""Text corpus preparation for language model training: filtering, deduplication, search and packing.

Each module implements one operator, and ``jobs`` applies them to a folder of input tables. Nothing
else in the library depends on this package.
"""
