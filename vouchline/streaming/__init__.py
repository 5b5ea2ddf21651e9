"""Structured Streaming versions of the daily batch jobs.

Every module has a ``start`` function that takes streaming DataFrames, from any source, and a store, and returns the
queries it started. Checkpoints are kept in the same store, so a restarted stream resumes where it stopped without
losing or duplicating rows. The ``backfill`` functions replay a stored table through a stream in
arrival order.
"""
