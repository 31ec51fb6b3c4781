"""Structured Streaming jobs that incrementally update result tables.

Each job module provides ``start_*`` functions, which take any streaming DataFrame and return the running query, and
``(spark, data_dir)`` entry points, which process all available data in a stored table and return the final result. Late
rows are never dropped, and results do not depend on arrival order, micro-batch boundaries or restarts.
"""
