"""End-to-end jobs and reports built from the operators.

Each module provides DataFrame transformations, jobs that read and write the given paths, and predefined queries with
the signature ``query(spark, data_dir)`` that run on a directory of Parquet tables.
"""
