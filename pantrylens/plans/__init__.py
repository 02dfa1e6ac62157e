"""Batch jobs. Each takes input and output locations and returns a report of run metrics."""
