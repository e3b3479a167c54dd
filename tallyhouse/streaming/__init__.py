"""Structured Streaming jobs that ingest Parquet files from inbox directories.

With an ``interval`` such as ``"5 minutes"``, a job runs until it is stopped; without one, it processes the available
files and exits. In both cases the next run resumes from the checkpoint in its ``output_dir``. No job uses a watermark,
because payments must be processed no matter how late they arrive. Each micro-batch reads at most ``batch_megabytes``
from an inbox, and its files are validated against the declared schema before any table is modified.
"""
