"""Predefined queries over a directory of screening tables.

Every query takes ``(spark, tables)``, where ``tables`` is the directory containing the Parquet
tables, and returns a DataFrame. Any output is written under ``spark.checkpoint.dir``; call the
jobs in ``riskloom.plans`` and ``riskloom.streaming`` directly to use a different output path.

The ``*_sql`` modules define equivalent DuckDB queries, and the tests compare the results.
"""
