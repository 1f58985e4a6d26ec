"""Deterministic random forest training."""

from __future__ import annotations

import math

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame

from waytally.session import cached

EXAMPLES_PER_TASK = 50_000
MAX_TASKS = 50_000


def train_forest(
    classifier: RandomForestClassifier,
    examples: DataFrame,
    id_col: str,
    num_examples: int,
) -> RandomForestClassificationModel:
    """Fit the classifier on `examples`, which has `num_examples` rows with `features` and `label` columns.

    Random sampling depends on each row's position within its partition. Partitioning and sorting by id keeps the
    model independent of unrelated input rows, cluster size and executor loss.
    """
    num_partitions = min(MAX_TASKS, math.ceil(num_examples / EXAMPLES_PER_TASK) + 1)
    sorted_examples = examples.repartition(num_partitions, id_col).sortWithinPartitions(
        id_col
    )
    with cached(sorted_examples.select("features", "label")) as training:
        return classifier.fit(training)
