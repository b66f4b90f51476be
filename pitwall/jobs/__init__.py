"""Batch jobs that write tables.

Entry points that take ``(spark, data_dir)`` also accept an optional ``output_dir``, which defaults to a new
directory under ``spark.checkpoint.dir``. The returned DataFrame is read back from the written output.
"""
