"""Batch jobs that take paths or DataFrames, run the operators and write the results."""
