"""Batch jobs. Each takes a SparkSession and the data directory, and returns a DataFrame.

Jobs that also write output take a ``work_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
