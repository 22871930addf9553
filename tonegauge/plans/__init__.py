"""Predefined queries over a directory of input tables, each a function of ``(spark, data_dir)``.

``data_dir`` may also be an ``Inputs`` instance that specifies a location for each table.
Queries that persist data write to a new directory under ``spark.checkpoint.dir``. To choose the
output path, call the underlying job in ``tonegauge.jobs`` or ``tonegauge.streaming``. The
``*_sql`` modules provide independent DuckDB SQL reference implementations for the tests.
"""
