"""Structured Streaming jobs that incrementally maintain a persistent table.

Each job converges to the result of the equivalent batch computation, regardless of arrival order,
micro-batch boundaries and restarts. Late data is never dropped.
"""
