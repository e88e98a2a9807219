"""Streaming jobs that incrementally update tables from incoming files.

Filings can arrive months late and must still be included, so no job uses a watermark. State is kept
per output key, never per input row. Results do not depend on arrival order or batch boundaries.
"""
