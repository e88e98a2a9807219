"""Validating and enriching consolidated rows, and aggregating them into the totals file."""
