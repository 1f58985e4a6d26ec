"""Batch jobs: loads, backfills, table maintenance and reports.

Each job is a function that takes `(spark, data_dir)` and returns a DataFrame. Jobs that write tables also take a
`work_dir`. Redelivered messages are deduplicated on `message_id`, and string comparisons are always exact.
"""
