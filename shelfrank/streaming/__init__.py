"""Structured Streaming jobs that incrementally update labels and features.

Logs can arrive days late and no row may be dropped, so none of the jobs sets a watermark. Each job
stores its checkpoint and tables in one folder and resumes from there on restart.
"""
