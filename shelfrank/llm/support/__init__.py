"""Shared helpers for corpus operators: Arrow batching, tokenization, arrays and tables."""
