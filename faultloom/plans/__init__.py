"""Batch jobs.

Each job takes a Spark session and a data directory and returns its main result. Jobs that also write
tables, models or reports accept an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Jobs that apply a saved model accept a ``model_dir``, defaulting to the data directory.
The ``*_sql`` modules contain equivalent DuckDB reference queries for the tests.
"""
