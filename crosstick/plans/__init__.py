"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the captured tables (see ``sources.captures``). Queries that write output use
a new directory under ``spark.checkpoint.dir``. If a query can be expressed in plain SQL, ``sql/``
contains a reference statement with the same name.
"""
