"""Streaming jobs. Each has a `(spark, data_dir)` entry point that replays stored tables."""
