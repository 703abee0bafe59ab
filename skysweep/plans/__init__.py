"""Batch jobs, one per module.

Each module provides a DataFrame transformation and a ``run`` entry point that reads the input
tables from a data directory. Jobs that write data take an output directory, which defaults to a
new scratch directory.
"""
