"""Batch jobs that read an input directory and write tables, reports and extracts.

Every entry point takes ``spark``, ``input_dir`` and an output directory, and returns a DataFrame of
what it wrote. The output directory defaults to a new one under ``spark.checkpoint.dir``.
"""
