"""Predefined queries: each takes a SparkSession and an input directory and returns a DataFrame.

Queries that write a table also take an output directory, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a companion ``<module>_sql`` with DuckDB reference
queries, and the tests compare the results of the two.
"""
