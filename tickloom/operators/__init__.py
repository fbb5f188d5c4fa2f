"""Transformations from DataFrames to DataFrames. They know nothing of where the data is stored.

A few run a job when they are called, to measure block borders or to save a small intermediate result.
"""
