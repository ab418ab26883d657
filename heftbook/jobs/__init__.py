"""Batch jobs that read input directories and maintain output tables. All are safe to rerun."""
