"""Multi-step jobs that read the landing directory and write tables.

Each takes `(spark, data_dir, output_dir)` and returns rows read back from its output. Without
an `output_dir` it writes to a new directory under `spark.checkpoint.dir`.
"""
