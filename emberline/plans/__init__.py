"""Batch jobs that validate inputs, run operators in sequence and write the results."""
