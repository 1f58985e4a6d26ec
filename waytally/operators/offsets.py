"""Look up a consumer group's committed topic offsets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull

from waytally.operators.joins import lookup_join
from waytally.operators.rows import latest_per_key
from waytally.session import cut_lineage

MONITOR_GROUP = "monitor"


def with_committed_offset(
    records: DataFrame, commits: DataFrame, group_name: str = MONITOR_GROUP
) -> DataFrame:
    """Add `next_offset` from the consumer group's latest commit for each record's partition, even if it was a rewind.

    The offset is null if the partition has no commit or its latest commit is a tombstone.
    """
    group_commits = commits.filter(col("group_name") == group_name).drop("group_name")
    latest_commits = latest_per_key(
        group_commits, ["topic_partition"], ["committed_at", "commit_id"]
    )
    offsets = cut_lineage(latest_commits.select("topic_partition", "next_offset"))
    return lookup_join(
        records, offsets, ["topic_partition"], offsets.count(), "topic_offset", "left"
    )


def is_unread() -> Column:
    """Return whether a record is at or after its partition's `next_offset`. If that is null, all records are unread."""
    return isnull("next_offset") | (col("topic_offset") >= col("next_offset"))
