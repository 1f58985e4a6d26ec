"""Structured Streaming jobs.

Each job has a `start_*` function, which starts it on any stream of messages in arrival order, and a function
taking `(spark, data_dir)`, which replays the stored topic through the job and returns its output table.
"""
