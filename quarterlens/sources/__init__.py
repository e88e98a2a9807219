"""Readers and writers for directory listings, archives, registry files, CSV files and tables."""
