"""Reconcile ledger postings against bank statement lines on Spark."""

__version__ = "0.1.0"
