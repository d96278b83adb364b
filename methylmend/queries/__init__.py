"""Predefined jobs on a study directory (see ``study``), each a function of ``(spark, data_dir)``.

Jobs that write tables accept an ``output_dir``. If it is omitted, the tables are written to
scratch space and last only for the lifetime of the application. To customise thresholds, call
the job's underlying function directly.

Each module has a companion ``*_sql`` module with equivalent reference queries in DuckDB SQL. The
tests compare the two.
"""
