"""Raw feed jobs: ingest the JSON files uploaded by gateways and track schema usage on the topic."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from waytally.functions.clock import utc_date
from waytally.session import cut_lineage, run_concurrently, work_folder
from waytally.sinks.layouts import TableSpec
from waytally.sinks.parquet import ParquetTable
from waytally.sources.frames import decode_frames, header_schema_id
from waytally.sources.lines import parse_lines
from waytally.sources.registry import table_registry
from waytally.sources.tables import SENSOR_COLUMNS, SENSOR_SCHEMA, read_table

GATEWAY_MESSAGES = TableSpec(
    "gateway_messages", f"line_id long, file_name string, {SENSOR_SCHEMA}"
)
LINE_QUARANTINE = TableSpec(
    "line_quarantine", "line_id long, file_name string, line_text string, status string"
)


def load_lines(lines: DataFrame, table: ParquetTable, quarantine: ParquetTable) -> None:
    """Append valid lines to `table` and invalid lines to `quarantine`, skipping lines already in either table."""
    loaded_ids = (
        table.read().select("line_id").union(quarantine.read().select("line_id"))
    )
    parsed = cut_lineage(
        parse_lines(lines.distinct().join(loaded_ids, "line_id", "left_anti"))
    )
    is_valid = col("status") == "ok"
    run_concurrently(
        lines.sparkSession,
        partial(table.write, parsed.filter(is_valid)),
        partial(quarantine.write, parsed.filter(~is_valid)),
    )


def sensor_lines_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load JSON lines into a typed table and quarantine invalid lines. The load is idempotent.

    Returns the union of both tables: every line's `status`, with sensor fields populated where the status is 'ok'.
    """
    folder = work_folder(spark, work_dir)
    table = ParquetTable(spark, folder, GATEWAY_MESSAGES)
    quarantine = ParquetTable(spark, folder, LINE_QUARANTINE)
    load_lines(read_table(spark, data_dir, "sensor_lines"), table, quarantine)
    valid_lines = table.read().select(
        "line_id", lit("ok").alias("status"), *SENSOR_COLUMNS
    )
    return valid_lines.unionByName(
        quarantine.read().select("line_id", "status"), allowMissingColumns=True
    )


def schema_adoption_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's frames, rejected frames and vehicles per schema, to track a firmware rollout.

    Shows when an old schema can be retired, and which schemas need to be registered or fixed. `schema_id` is null for
    frames without a header; `subject_name` and `schema_version` are null for ids missing from the schema registry.
    """
    schemas = read_table(spark, data_dir, "sensor_schemas")
    frames = read_table(spark, data_dir, "sensor_frames").select(
        utc_date("arrived_at").alias("traffic_date"),
        when(header_schema_id() >= 0, header_schema_id()).alias("schema_id"),
        *("message_id", "payload"),
    )
    return (
        decode_frames(frames, table_registry(schemas))
        .select("traffic_date", "schema_id", "message_id", "status", "vehicleid")
        .distinct()
        .groupBy("traffic_date", "schema_id")
        .agg(
            count("*").alias("frames"),
            count_if(col("status") != "ok").alias("rejected"),
            count_distinct("vehicleid").alias("vehicles"),
        )
        .join(schemas, "schema_id", "left")
        .select(
            "traffic_date",
            "schema_id",
            "subject_name",
            "schema_version",
            "frames",
            "rejected",
            "vehicles",
        )
    )
