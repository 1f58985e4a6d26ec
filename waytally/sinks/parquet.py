"""Idempotent appends, upserts and row expiry (TTL) on plain Parquet.

Each write creates one commit directory, `commit=<first>-<last>-<token>`, so its cost is independent of the table's
size. A commit covers the writes numbered `first` to `last` and supersedes older commits within that range.
Keyed tables are merged on read, keeping the latest row per key. A table has one writer at a time. Compactions
and purges run on a background thread so that they don't block writes.
"""

from __future__ import annotations

import uuid
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp

from waytally.operators.joins import lookup_join, weighted_count
from waytally.operators.rows import latest_per_key, empty_dataframe
from waytally.sinks.folder import Folder
from waytally.sinks.layouts import TableSpec
from waytally.sources.files import stream_folder

# Tiered compaction: this many writes are merged into one commit, this many of those into another, and so on. Readers
# merge few commits, and each row is rewritten only a few times.
COMPACTION_INTERVAL = 32


class Commit(NamedTuple):
    """One commit directory of a table."""

    first: int
    last: int
    token: str

    @classmethod
    def parse(cls, name: str) -> Commit:
        first, last, token = name.removeprefix("commit=").split("-", 2)
        return cls(int(first), int(last), token)

    @property
    def name(self) -> str:
        return f"commit={self.first:012d}-{self.last:012d}-{self.token}"


class ParquetTable:
    """A Parquet table with the given spec, stored at `<root>/<spec.name>`."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        fold_every: int = COMPACTION_INTERVAL,
    ) -> None:
        self.layout = spec
        self.path = f"{root}/{spec.name}"
        self._spark = spark
        self._folder = Folder(spark, self.path)
        self._fold_every = fold_every
        self._newest: Commit | None = None
        self._upkeep = ThreadPoolExecutor(1)
        self._folds: list[Future] = []

    @property
    def is_new(self) -> bool:
        """Whether the table has no commits yet, not even an empty batch."""
        return not self._commits()

    def write(self, df: DataFrame, token: str | None = None) -> None:
        """Append or upsert rows, unless `token` identifies them as a retry of the stream's last batch."""
        # A followed table is never compacted and its listing grows with every batch, so cache the latest commit.
        commits = (
            [self._newest] if self.layout.followed and self._newest else self._commits()
        )
        if any(commit.token == token for commit in commits):
            # Spark commits streaming state only when the batch is evaluated, so evaluate a retried batch too.
            df.write.format("noop").mode("append").save()
            return
        commit_number = _next_commit_number(commits)
        commit = Commit(commit_number, commit_number, token or uuid.uuid4().hex)
        self._publish(commit, self.layout.shape(df))
        self._newest, span = commit, 1
        while commit_number % (span * self._fold_every) == 0:
            span *= self._fold_every
        if span > 1 and not self.layout.followed:
            self._start_fold(commit._replace(first=commit_number - span + 1))

    def purge(self, now: Column) -> None:
        """Start a background rewrite that drops rows expired as of `now`, which must be a constant."""
        if commits := _visible_commits(self._commits()):
            self._start_fold(commits[0]._replace(first=0), now)

    def settle(self, free_space: bool = False) -> None:
        """Wait for compactions and purges. With `free_space`, remove the superseded commits kept for active readers."""
        while self._folds:
            self._folds.pop(0).result()
        for commit in _superseded_commits(self._commits()) if free_space else ():
            self._folder.retract(commit.name)

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table with `df`."""
        self._publish(
            Commit(1, _next_commit_number(self._commits()), uuid.uuid4().hex),
            self.layout.shape(df),
        )

    def compact(self, now: Column | None = None) -> None:
        """Rewrite the table as a single commit, dropping overwritten rows and rows expired as of `now`."""
        if self.layout.followed:
            raise ValueError(
                f"compacting {self.layout.name} would hand its followers all rows again"
            )
        if commits := _visible_commits(self._commits()):
            self._publish(
                Commit(1, _next_commit_number(commits), commits[0].token),
                self.read(now),
            )

    def read(self, now: Column | None = None) -> DataFrame:
        """Return the rows that have not expired as of `now`, which defaults to the current time."""
        df = self.read_with_expired()
        if not self.layout.expires:
            return df
        return df.filter(
            col("expires_at") > (current_timestamp() if now is None else now)
        )

    def read_with_expired(self) -> DataFrame:
        """Return the current rows, including expired ones that have not yet been purged or compacted away."""
        self.settle()
        return self._merge(_visible_commits(self._commits())).filter(
            f"NOT ({self.layout.deleted_if})"
        )

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Return the current rows for `keys`, including expired ones. Other keys are filtered out during the scan."""
        return self._merge(_visible_commits(self._commits()), keys).filter(
            f"NOT ({self.layout.deleted_if})"
        )

    def stream(self) -> DataFrame:
        """Read the table as a stream. Each micro-batch contains the writes made since the previous one."""
        if not self.layout.followed:
            raise ValueError(f"{self.layout.name} is not laid out to be followed")
        self._folder.create()
        return stream_folder(self._spark, self.path, self.layout.schema)

    def superseded_folders(self) -> list[str]:
        """Return the directories that no new reader will open, for an external retention job to delete."""
        self.settle()
        return [
            self._folder / commit.name
            for commit in _superseded_commits(self._commits())
        ]

    def _commits(self) -> list[Commit]:
        return [Commit.parse(name) for name in self._folder.names()]

    def _publish(self, commit: Commit, df: DataFrame) -> None:
        if self.layout.partition_by:
            # Rebalance to avoid one small file per task and partition. Large partitions are still split across tasks.
            df = df.hint("rebalance", *self.layout.partition_by)
        self._folder.publish(
            commit.name, df.write.partitionBy(*self.layout.partition_by)
        )

    def _merge(self, commits: list[Commit], keys: DataFrame | None = None) -> DataFrame:
        if not commits:
            return empty_dataframe(self._spark, self.layout.schema)
        reader = self._spark.read.schema(f"{self.layout.schema}, commit string").option(
            "basePath", self.path
        )
        df = reader.parquet(*(self._folder / commit.name for commit in commits))
        if keys is not None:
            df = lookup_join(df, keys, self.layout.key, weighted_count(keys), "commit")
        if self.layout.key and len(commits) > 1:
            df = latest_per_key(df, self.layout.key, (*self.layout.version, "commit"))
        return df.select(*self.layout.columns)

    def _start_fold(self, target: Commit, now: Column | None = None) -> None:
        # Propagate failures from earlier background compactions to the writer.
        while self._folds and self._folds[0].done():
            self._folds.pop(0).result()
        self._folds.append(
            self._upkeep.submit(
                self._fold, target, now, _superseded_commits(self._commits())
            )
        )

    def _fold(
        self, target: Commit, now: Column | None, already_superseded: list[Commit]
    ) -> None:
        commits = self._commits()
        inputs = [
            commit
            for commit in _visible_commits(commits)
            if target.first <= commit.first and commit.last <= target.last
        ]
        if not inputs or target in commits or (now is None and len(inputs) == 1):
            return
        df = self._merge(inputs)
        if inputs[-1].first <= 1:
            df = df.filter(f"NOT ({self.layout.deleted_if})")
        if now is None:
            self._publish(target._replace(first=inputs[-1].first), df)
        else:
            self._publish(target, df.filter(col("expires_at") > now))
        # Commits superseded by this compaction are kept until the next one, so that active readers can finish.
        for commit in already_superseded:
            self._folder.retract(commit.name)


def _next_commit_number(commits: list[Commit]) -> int:
    return max((commit.last for commit in commits), default=0) + 1


def _visible_commits(commits: list[Commit]) -> list[Commit]:
    """Return the commits that have not been superseded, newest first."""
    visible: list[Commit] = []
    for commit in sorted(commits, key=lambda commit: (-commit.last, commit.first)):
        if not visible or commit.last < visible[-1].first:
            visible.append(commit)
    return visible


def _superseded_commits(commits: list[Commit]) -> list[Commit]:
    return sorted(set(commits) - set(_visible_commits(commits)))
