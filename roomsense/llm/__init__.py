"""Operators for preparing text corpora: filtering, deduplication, tokens and packing.

Nothing else in the package imports this subpackage.
"""
