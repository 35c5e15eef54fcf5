"""Batch jobs: each reads its inputs, applies operators, writes any outputs and returns its result.

Every job is called as ``job(spark, input_dir)``. Jobs that write output also take ``lake_dir``, which defaults to
a new directory under ``spark.checkpoint.dir``. A job module's ``*_sql`` counterpart contains DuckDB reference queries,
and the tests compare their results with those of the jobs.
"""
