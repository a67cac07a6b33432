"""Operators for preparing training text: deduplication, packing, search, filtering, encoding, archives.

Nothing else in the library imports this subpackage.
"""
