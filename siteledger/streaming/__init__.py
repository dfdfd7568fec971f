"""Structured Streaming jobs that incrementally update stored tables as input files arrive.

Every entry point takes ``(spark, input_dir, work_dir)``, processes the pending files in several
micro-batches, and returns its output table. Calling it again with the same ``work_dir`` resumes an
interrupted run or ingests newly arrived files. No job sets a watermark, because late-arriving rows
must correct earlier results.

A micro-batch reads at most ``batch_bytes`` from each feed. Stateful jobs distribute their state
over ``state_partitions``, which is fixed on the first run. For jobs whose state grows, the default
is based on the feed size.
"""
