"""Streaming versions of the batch jobs, which update their results as Parquet files arrive in a directory.

Each ``start_*`` function starts a query that stores its output table and checkpoint in one target directory.
When restarted with the same directory, it resumes without losing or duplicating rows. Each ``stream_*`` job
processes all available data from a source table in a data directory and returns the result.

Observations can arrive years late and must still be included, so no query uses a watermark. State is one
small row per lot and year, or per model and period, and is pre-aggregated before the shuffle.
"""
