"""Document quality scoring with hierarchical empirical Bayes.

A logistic regression scores each text, and its probabilities are aggregated by path and host to estimate site quality.
Host rates are shrunk towards the corpus rate and path rates towards their host's rate, as in a beta-binomial model
with prior strengths estimated from the variance between hosts and between paths. The site's leave-one-out rate is the
document's prior, which is updated with the classifier's likelihood ratio to give the posterior.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    log,
    tanh,
    xxhash64,
)

from waytally.llm.arrays import to_list_array
from waytally.llm.columns import apply_in_chunks, sanitize_text
from waytally.llm.text_features import FEATURE_COUNT, extract_text_features
from waytally.operators.joins import lookup_join
from waytally.session import cut_lineage, ship_library

RIDGE_PENALTY = 1.0

# Bounds on the prior strength, as document pseudo-counts. The upper bound represents no variance between sites.
LEAST_STRENGTH, MOST_STRENGTH = 2.0, 1e9


@dataclass(frozen=True)
class TextClassifier:
    """Logistic regression on `extract_text_features`, with the positive class's base log odds in the training set."""

    weights: np.ndarray
    intercept: float
    base_log_odds: float

    def log_odds(self, texts: pa.Array) -> pa.Array:
        """Return the log odds that each text is high quality."""
        return pa.array(
            (extract_text_features(texts) * self.weights).sum(axis=1) + self.intercept
        )


def train_quality_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> TextClassifier:
    """Fit the classifier on the `text` of up to `max_examples` documents with a `quality` of 0 or 1 in `labels`.

    Documents are sampled by a hash of `doc_id`. Other label values are ignored, conflicting labels are averaged, and
    examples are deduplicated by id. With no examples, the classifier predicts a probability of 0.5 for every text.
    """
    ship_library(docs.sparkSession)
    valid_labels = labels.select("doc_id", col("quality").cast("int")).filter(
        col("quality").isin(0, 1)
    )
    sampled_labels = valid_labels.groupBy("doc_id").agg(avg("quality").alias("quality"))
    sampled_labels = sampled_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = (
        lookup_join(
            docs.select("doc_id", "text"),
            sampled_labels,
            ["doc_id"],
            max_examples,
            "text",
        )
        .select(
            "doc_id",
            "quality",
            apply_in_chunks(
                _extract_feature_lists, sanitize_text(), "array<double>"
            ).alias("features"),
        )
        .groupBy("doc_id", "quality")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    if not len(examples):
        return TextClassifier(np.zeros(FEATURE_COUNT), 0.0, 0.0)
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, FEATURE_COUNT)
    )
    return _fit_logistic_regression(features, examples["quality"].to_numpy())


def score_quality(
    docs: DataFrame,
    classifier: TextClassifier,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Score each row using its full `text` and the site identified by the `host` and `path` expressions.

    Returns `doc_id`, `host`, `path`, the classifier's `text_score`, the leave-one-out `host_score` and `path_score`,
    the posterior `quality`, and `keep`, which is true when `quality` is at least `threshold`. Null text is treated as
    empty, and a null host or path is a regular grouping key. Duplicate rows are each counted and get identical results.
    Empty input returns no rows, and extra columns are ignored.
    """
    ship_library(docs.sparkSession)
    log_odds = apply_in_chunks(classifier.log_odds, sanitize_text(), "double")
    predictions = docs.select(
        "doc_id", host.alias("host"), path.alias("path"), log_odds.alias("log_odds")
    )
    scored = shrink_by_site(cut_lineage(predictions), classifier.base_log_odds)
    return scored.withColumn("keep", col("quality") >= threshold)


def shrink_by_site(predictions: DataFrame, base_log_odds: float) -> DataFrame:
    """Combine any classifier's `log_odds`, relative to its prior `base_log_odds`, with the `host` and `path` rates.

    Only per-site aggregates are shuffled, so the input can be arbitrarily skewed by host.
    """
    keys = {"host_key": xxhash64("host"), "path_key": xxhash64("host", lit(0), "path")}
    scored = predictions.withColumns({"text_score": _sigmoid(col("log_odds")), **keys})
    # Sum as decimals so the result does not depend on aggregation order.
    path_aggs = count("*").alias("path_docs"), F.sum(
        col("text_score").cast("decimal(10, 9)")
    ).alias("path_good")
    path_stats = cut_lineage(scored.groupBy(*keys).agg(*path_aggs))
    host_stats = path_stats.groupBy("host_key").agg(
        F.sum("path_docs").alias("host_docs"),
        F.sum("path_good").cast("double").alias("host_good"),
    )
    totals = path_stats.agg(
        count("*").alias("paths"),
        F.sum("path_docs").alias("docs"),
        F.sum("path_good").alias("good"),
    )
    totals = totals.first()
    path_stats = path_stats.withColumn("path_good", col("path_good").cast("double"))

    # Smooth with one pseudo-count at the classifier's base rate to keep the corpus rate away from 0 and 1.
    corpus_rate = (float(totals.good or 0) + 1 / (1 + math.exp(-base_log_odds))) / (
        (totals.docs or 0) + 1
    )
    host_strength = estimate_prior_strength(
        host_stats.select(lit(0), "host_docs", "host_good")
    )
    path_strength = estimate_prior_strength(
        path_stats.select("host_key", "path_docs", "path_good")
    )

    def shrink_rate(level: str, prior: Column | float, strength: float) -> Column:
        leave_one_out_sum = greatest(col(f"{level}_good") - col("text_score"), lit(0.0))
        return (leave_one_out_sum + strength * prior) / (
            col(f"{level}_docs") - 1 + strength
        )

    site_stats = lookup_join(
        path_stats, host_stats, ["host_key"], totals.paths, "path_key"
    )
    prior = least(greatest("path_score", lit(1e-12)), lit(1 - 1e-12))
    return (
        lookup_join(scored, site_stats, list(keys), totals.paths, "doc_id")
        .withColumn("host_score", shrink_rate("host", corpus_rate, host_strength))
        .withColumn("path_score", shrink_rate("path", col("host_score"), path_strength))
        .withColumn(
            "quality",
            _sigmoid(log(prior / (1 - prior)) + col("log_odds") - base_log_odds),
        )
        .select(
            "doc_id",
            "host",
            "path",
            "text_score",
            "host_score",
            "path_score",
            "quality",
        )
    )


def estimate_prior_strength(group_stats: DataFrame) -> float:
    """Estimate the pseudo-count given to a parent's rate from rows of (parent, group size, positive count).

    Uses the method of moments: the overdispersion of groups around their parents estimates the intraclass correlation,
    and the beta prior with that correlation has strength 1 / correlation - 1.
    """
    size = col("size").cast("double")
    positives = col("good")
    parents = group_stats.toDF("parent", "size", "good").groupBy("parent")
    parents = parents.agg(
        count("*").alias("groups"),
        F.sum(size).alias("size"),
        F.sum(positives).alias("good"),
        F.sum(positives * positives / size).alias("squares"),
        F.sum(size * size).alias("size_squares"),
    )
    variance = positives / size * (1 - positives / size)
    dof = col("groups") - 1
    overdispersion = col("squares") - positives * positives / size - variance * dof
    max_overdispersion = variance * (size - col("size_squares") / size - dof)
    excess, max_excess = (
        parents.filter(dof > 0)
        .agg(F.sum(overdispersion), F.sum(max_overdispersion))
        .first()
    )
    if not excess or excess <= 0 or max_excess <= 0:
        return MOST_STRENGTH
    return min(max(max_excess / excess - 1, LEAST_STRENGTH), MOST_STRENGTH)


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    return to_list_array(
        extract_text_features(texts).ravel(), FEATURE_COUNT * np.arange(len(texts) + 1)
    )


def _sigmoid(log_odds: Column) -> Column:
    return (1 + tanh(log_odds / 2)) / 2


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> TextClassifier:
    """Fit a ridge-penalised logistic regression on standardised features using Newton's method with step halving."""
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 1e-3)
    design = np.column_stack([(features - mean) / std, np.ones(len(labels))])

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, design @ weights).sum()
            - labels @ design @ weights
            + RIDGE_PENALTY * weights @ weights / 2
        )

    weights, step = np.zeros(design.shape[1]), np.ones(1)
    while np.abs(step).max() > 1e-6:
        predicted = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = design.T * (
            predicted * (1 - predicted)
        ) @ design + RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design.T @ (labels - predicted) - RIDGE_PENALTY * weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
    coefficients = weights[:-1] / std
    base_odds = (labels.sum() + 1) / ((1 - labels).sum() + 1)
    return TextClassifier(
        coefficients, float(weights[-1] - coefficients @ mean), math.log(base_odds)
    )
