"""Batch jobs. Each takes DataFrames and table stores, commits its tables atomically, and can be rerun if interrupted."""
