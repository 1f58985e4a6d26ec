"""Streaming Parquet file source, used for replays and for deployments without a broker."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from waytally.sources.tables import SCHEMAS


def stream_folder(
    spark: SparkSession, path: str, schema: StructType | str, **options: bool
) -> DataFrame:
    """Stream the Parquet files under `path`. Each micro-batch reads all files added since the previous one."""
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **options)
        .parquet(path)
    )


@dataclass(frozen=True)
class FrameFolder:
    """A file source with the `sensor_frames` schema. A frame that lands after a newer one was read counts as late."""

    path: str

    def frames(
        self, spark: SparkSession, next_offsets: DataFrame | None = None
    ) -> DataFrame:
        """Stream from the earliest file. A file source can't seek to offsets, so the caller must filter by them."""
        return stream_folder(spark, self.path, SCHEMAS["sensor_frames"])
