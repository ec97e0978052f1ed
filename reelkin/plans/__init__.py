"""Batch jobs, grouped by purpose.

Each module contains functions that operate on DataFrames or paths, along with predefined queries. A query
takes ``(spark, data_dir)``, where ``data_dir`` is a directory containing the standard tables. Queries that
write data also take an ``output`` directory, which defaults to scratch space.
"""
