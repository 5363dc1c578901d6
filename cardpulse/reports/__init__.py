"""Read-only reports over an input folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The ``sql`` folder contains equivalent plain SQL queries that the tests use as reference implementations.
"""
