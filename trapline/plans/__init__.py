"""Batch jobs and reports, each a function that takes a SparkSession and a data directory.

Jobs that modify tables also take ``output_dir``; see :class:`trapline.sources.store.Store`.
A plan's companion ``*_sql`` module provides a reference implementation in plain DuckDB SQL for the tests.
"""
