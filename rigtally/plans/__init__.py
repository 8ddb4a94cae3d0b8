"""Named queries. Each takes a SparkSession and an input directory, and returns a DataFrame.

Queries that run a job give it a new output directory under ``spark.checkpoint.dir``. Each module
has a matching ``*_sql`` module with equivalent DuckDB SQL, written independently of the Spark
code; the tests compare their results.
"""
