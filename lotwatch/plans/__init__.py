"""Pest-risk jobs, built from the operators.

Each module provides DataFrame transformations and jobs with the signature ``job(spark, data_dir, ...)`` that read
source tables from a data directory. Jobs that write output accept an output path, which defaults to a new
directory under ``spark.checkpoint.dir``.
"""
