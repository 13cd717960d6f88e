"""Predefined queries over a store or a directory of Parquet extracts (see ``sources.extracts``).

Each query takes a SparkSession and the input directory and returns a DataFrame. The input is never
modified: queries that write use a copy or a new directory under ``spark.checkpoint.dir``.

``sql/NAME.sql`` defines the expected result of the query with that name in plain DuckDB SQL.
"""
