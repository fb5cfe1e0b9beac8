"""Batch jobs, each composed of a source, operators and a sink.

Jobs named ``run_*`` read raw files and produce a report. The others take ``(spark, data_dir)``, where ``data_dir``
holds the Parquet tables defined in ``sources.schemas``; those that write data also take ``output``, which
defaults to a new directory in the shared scratch space. The ``*_sql`` modules compute the same results in
DuckDB SQL as an independent check.
"""
