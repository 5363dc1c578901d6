"""Jobs that write tables. Each takes ``(spark, data_dir, output_dir)`` and returns the stored result.

If ``output_dir`` is omitted, a job writes to a new directory under ``spark.checkpoint.dir``. Jobs are
idempotent: rerunning one, even after an interruption, neither loses nor duplicates rows. If the directory
contains a merged opt-out registry, scoring and publishing jobs exclude the customers it blocks.
"""
