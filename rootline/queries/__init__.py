"""Predefined queries that run the operators and jobs on a directory of ``<table>.parquet`` inputs.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame with a flat schema. Queries
that run a job write to a new directory under ``spark.checkpoint.dir`` and read the result back.
Most queries are paired with DuckDB reference SQL that computes the same result independently.
"""
