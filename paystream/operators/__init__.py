"""Batch jobs of the platform, each a function from DataFrames to a DataFrame."""
