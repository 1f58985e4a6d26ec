"""Spark session setup for Python tasks that process full texts."""

from __future__ import annotations

from pyspark.sql import SparkSession

from waytally.session import ship_library

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Keep batches small: each is held both off-heap in the JVM and in Python, and neither releases that memory promptly.
BATCH_BYTES = 1 << 20


def prepare_text_tasks(spark: SparkSession) -> None:
    """Ship the library to executors and set a small Arrow batch size unless one is already configured."""
    ship_library(spark)
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)
