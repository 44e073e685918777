"""Models fitted on the logs and the features. Fitting is aggregation, so it scales as that does."""
