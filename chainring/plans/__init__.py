"""Spark jobs, grouped by domain.

Each module has two layers. Composable DataFrame-to-DataFrame transformations hold the logic.
Entry points taking ``(spark, data_dir)`` run a full job on the input tables in a data directory.
Jobs that write data take an output directory ``out``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
