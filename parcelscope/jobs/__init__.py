"""Batch jobs that read from an input directory and write to an output directory.

Each job takes `(spark, data_dir, output_dir)`, never modifies its input, is safe to rerun after an
interruption, and returns a DataFrame summarizing its output. If `output_dir` is omitted, the job
writes to a new directory under `spark.checkpoint.dir`.
"""
