"""Structured Streaming jobs that update tables incrementally as files arrive.

Their output matches that of the batch jobs for the same input, regardless of micro-batch
boundaries or restarts. Late data is never dropped.
"""
