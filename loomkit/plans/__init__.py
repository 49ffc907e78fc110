"""End-to-end jobs over the warehouse's raw tables.

Every job is a function ``job(spark, data_dir, **params) -> DataFrame`` that
reads the raw tables under ``data_dir``, writes what the job is meant to
store under the session's shared checkpoint folder, and returns its result.
"""
