"""Tests for the tallymark library."""
