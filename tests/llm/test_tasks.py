"""Test the size of the Arrow batches that send text to Python workers."""

from __future__ import annotations

import pyarrow as pa

from waytally.llm.tasks import BATCH_BYTES, BATCH_BYTES_CONF_KEY, prepare_text_tasks
from waytally.session import overridden


def test_arrow_batches_are_size_limited_and_oversized_text_is_not_split(spark):
    def measure_batches(batches):
        return (
            pa.record_batch({"texts": [len(batch)], "size": [batch.nbytes]})
            for batch in batches
        )

    prepare_text_tasks(spark)
    texts = spark.range(1000, numPartitions=1).selectExpr(
        "repeat('a', if(id = 0, 3000000, 10000)) AS text"
    )
    first_batch, *remaining_batches = texts.mapInArrow(
        measure_batches, "texts long, size long"
    ).collect()
    assert first_batch.texts == 1 and first_batch.size >= 3_000_000
    assert sum(batch.texts for batch in remaining_batches) == 999
    assert max(batch.size for batch in remaining_batches) < BATCH_BYTES + 20_000


def test_preserves_explicitly_configured_batch_size(spark):
    with overridden(spark, {BATCH_BYTES_CONF_KEY: "32m"}):
        prepare_text_tasks(spark)
        assert spark.conf.get(BATCH_BYTES_CONF_KEY) == "32m"
