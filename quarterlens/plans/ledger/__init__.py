"""Consolidation and profiling of raw ledger lines."""
