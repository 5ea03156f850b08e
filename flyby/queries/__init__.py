"""Predefined queries: functions that take ``(spark, data_dir)`` and run one job with default settings.

``data_dir`` contains the input tables defined in :mod:`flyby.sources.inputs`. Queries write any tables to a new
temporary directory; call the jobs in :mod:`flyby.plans` and :mod:`flyby.streaming` to write to persistent storage.
Each module has a companion ``*_sql`` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
