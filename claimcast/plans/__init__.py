"""Batch jobs and predefined queries over a directory of claim tables.

A predefined query takes ``(spark, data_dir)`` and returns a DataFrame. If it runs a job that
writes files, they go to a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules
provide DuckDB SQL reference implementations to verify the results independently.
"""
