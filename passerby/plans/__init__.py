"""Entry points for the built-in reports and jobs. Each takes a Spark session and a data directory.

The directory contains either the raw tables or the model written by the monthly refresh. Reports accept
an optional ``Selection``. Jobs write their tables to ``output_dir``, which defaults to a new directory
under ``spark.checkpoint.dir``.
"""
