"""Built-in jobs that run on a directory of input tables, described in ``inputs``.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write data also take an
``output`` directory, which defaults to a new one under ``spark.checkpoint.dir``. The files in ``sql``
are DuckDB SQL reference implementations that the tests compare job results against.
"""
