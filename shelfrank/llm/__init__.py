"""Text corpus preparation for LLM training: filtering, deduplication, tokenization and sharding.

Operators take and return DataFrames, and `queries` binds each to a folder of tables. Nothing else
in the library imports this package.
"""
