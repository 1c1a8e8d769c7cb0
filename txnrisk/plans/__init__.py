"""Batch jobs. Each takes input and output paths and can be rerun without creating duplicates."""
