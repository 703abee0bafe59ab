"""Structured Streaming jobs, one per module.

Each module has ``start``, which takes streaming DataFrames and an output directory and returns the
running query, and ``result``, which reads the output stored so far. With a trigger interval in
``every`` (such as ``"10 seconds"``), a job runs until stopped; without one, it processes the
available data and exits. Restarting on the same directory resumes without data loss or duplicates.
"""
