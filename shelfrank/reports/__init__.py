"""Data quality reports on the logs and features, for validating a dataset before training."""
