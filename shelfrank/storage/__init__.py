"""Scratch and persistent tables, stored as Parquet directories on the cluster's shared storage."""
