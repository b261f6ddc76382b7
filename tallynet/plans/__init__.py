"""Batch jobs that read named tables, apply operators and return the result.

Each job is called as ``job(spark, data_dir)``. Jobs that write output also take ``out_dir``, which
defaults to a new directory in the cluster's shared storage. The ``*_sql`` modules compute the same results
in plain DuckDB SQL and serve as independent reference implementations for the tests.
"""
