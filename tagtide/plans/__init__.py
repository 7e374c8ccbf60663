"""Batch jobs. Each entry point takes `(spark, tables)` and runs on a directory of tables."""
