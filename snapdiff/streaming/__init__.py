"""Structured Streaming jobs: history rows or staged exports arriving as files.

Each job reads a folder of Parquet files as a stream and applies every micro-batch with
``foreachBatch``. State lives in tables under a target folder, written with dynamic partition
overwrite keyed by the batch or the snapshot, so a batch replayed after a restart replaces what
its first attempt wrote instead of adding to it. The stream's checkpoint records which files
were consumed, so a restarted job resumes where it stopped.
"""
