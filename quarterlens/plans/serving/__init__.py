"""Serving layer for the dashboard, handling both batched and single requests."""
