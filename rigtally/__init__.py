"""Field operations and revenue analytics on Apache Spark.

Each layer builds on the ones listed before it:

- ``functions``: column expressions (fiscal calendar, money, parsing, statistics).
- ``sources``: schema-validated reads and atomic dataset writes.
- ``operators`` and ``forecasting``: DataFrame transformations and models.
- ``jobs`` and ``streaming``: entry points that read inputs, write results and report on them.
- ``plans``: named queries that take a session and a data directory and return one DataFrame.
"""
