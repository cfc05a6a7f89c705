"""Spark jobs. Each reads its tables, composes operators, writes its outputs and returns its result.

A job takes the Spark session and a ``source`` that identifies the warehouse (see
:mod:`shelftag.sources.warehouse`). Jobs that write also take an ``output`` location, which defaults to a
new directory under ``spark.checkpoint.dir``. Row counts and metrics are logged.

The ``*_sql.py`` file next to a job module contains independent reference queries in DuckDB SQL. The
tests compare each job's result with its reference query.
"""
