"""Pipeline jobs and queries, organized by stage.

In each stage, ``jobs`` writes outputs and reports to a caller-supplied location, and ``queries``
contains functions of ``(spark, folder)`` that return one result from a folder of input tables.
A query that wraps a job runs it in the shared scratch folder. The ``.sql`` files are independent
DuckDB implementations of the same results; see `quarterlens.crosscheck`.
"""
