"""Predefined queries over a directory of the study's Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that also write files accept
an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Each module's
``*_sql.py`` holds equivalent DuckDB SQL where possible; the tests compare the results of the two.
"""
