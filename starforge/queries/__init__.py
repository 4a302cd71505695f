"""Ready-to-run jobs, each a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` is a directory of Parquet tables (``starforge.sources.tables``). Measures, audits,
reports and models also accept a warehouse build directory, in which case they read its persisted
layers. Jobs that write output take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.

Each ``*_sql`` module is a DuckDB SQL reference implementation of the corresponding job module,
written independently of the Spark code. The tests compare their results.
"""
