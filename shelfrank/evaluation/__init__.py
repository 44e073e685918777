"""Rank search results and evaluate ranking quality.

Every window partition in this package is one result list, which already fits in a single input row.
"""
