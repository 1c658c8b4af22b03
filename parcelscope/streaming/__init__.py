"""Structured Streaming jobs that incrementally update a table as files arrive.

Each job takes `(spark, data_dir, output_dir, pace)` and returns its table. When restarted with the
same output folder, it resumes from its checkpoint without losing or duplicating rows. Static
(non-streaming) tables are read as of job startup.

Scans can arrive days late and must still be counted, so no job sets a watermark. State therefore
never expires, and is stored on disk: in RocksDB or in the job's own tables. Those tables are
sorted, so a micro-batch reads only the Parquet pages near its keys, regardless of history size.
"""
