"""Structured Streaming jobs that incrementally update stored tables and resume from checkpoints.

Each job watches a source directory for Parquet files. It processes the available files and exits, or
keeps running if given a trigger `interval` such as '1 minute'. It writes versioned tables (see
`wearline.sources.storage`) to `output_dir`, next to the stream's `_checkpoint`. Spark replays the unfinished
micro-batch on restart, so every step is idempotent. By default, late data is never dropped.
"""
