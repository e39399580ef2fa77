"""Batch jobs and reports, organized by domain.

Each module defines DataFrame transformations, followed by the queries that run them on a directory of tables.
A query takes ``(spark, data_dir)`` and writes any output to a directory given by ``resolve_output_directory``.
"""
