"""Batch jobs that run operators end to end and publish their results."""
