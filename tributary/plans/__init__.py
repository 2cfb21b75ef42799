"""Batch jobs, each a function of ``(spark, root)`` over the tables in ``root``."""
