"""Spark session utilities and shared storage for data that must survive executor loss."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from waytally.sinks.folder import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# For rows of IDs and counts, this gives files of a few megabytes.
ROWS_PER_FILE = 100_000

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A stream runs the same few dozen plans every few seconds. These settings keep generated code cached across
    # batches, and avoid verbose plan descriptions and several JVM calls per column expression.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_applications_with_library: set[str] = set()
_ship_lock = threading.Lock()


def build_session(
    app_name: str = "waytally", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. Master and sizing come from `spark-submit` or `settings`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


def shuffle_tasks(spark: SparkSession) -> int:
    """Return the session's shuffle partition count before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="waytally-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def work_folder(spark: SparkSession, work_dir: str | None = None) -> str:
    """Return a job's output directory: `work_dir` if given, otherwise a unique path under the shared folder."""
    return (
        work_dir.rstrip("/")
        if work_dir
        else f"{shared_folder(spark)}/waytally-{uuid.uuid4().hex}"
    )


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to executors once per application. A zipped package already came via `--py-files`."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _ship_lock:
        if package_dir.is_dir() and sc.applicationId not in _applications_with_library:
            folder = Folder(spark, work_folder(spark))
            folder.write_bytes("waytally-library.zip", _zip_package(package_dir))
            sc.addPyFile(folder / "waytally-library.zip")
            _applications_with_library.add(sc.applicationId)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    return buffer.getvalue()


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder so they are computed once and survive executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def compact_if_small(rows: DataFrame, expected_rows: int) -> DataFrame:
    """Repartition a small shuffle result with narrow rows to avoid writing one tiny file per task."""
    num_files = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        expected_rows // ROWS_PER_FILE,
    )
    return (
        rows.repartition(num_files)
        if 4 * num_files <= shuffle_tasks(rows.sparkSession)
        else rows
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results once all have finished."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
