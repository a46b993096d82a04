"""Idempotent batch jobs that run operators and publish the results."""
