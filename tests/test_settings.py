"""Tests for the CLI, the config file, and the Kafka, schema registry and Cassandra connectors.

No external services are contacted; all addresses are placeholders.
"""

from __future__ import annotations

import io
import json
import re
import urllib.error
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from tests.support import make_dataframe, make_message, to_sorted_rows
from waytally.catalog import jobs
from waytally.cli import main
from waytally.config import ConfigError, load_config
from waytally.operators.messages import sightings, with_expiry
from waytally.session import SHARED_FOLDER_SETTING, shared_folder
from waytally.sinks.cassandra import BOOKKEEPING_COLUMNS
from waytally.sources.kafka import frames_from_records
from waytally.sources.registry import open_registry
from waytally.streaming.monitor import MonitorOutput, MonitorRules

EXAMPLE_CONFIG_PATH = Path(__file__).parent.parent / "conf" / "monitor.toml"


@pytest.fixture
def full_config(tmp_path):
    """Load the example config with its optional settings uncommented."""
    (tmp_path / "full.toml").write_text(
        re.sub(
            r"^# (?!path)(\w+ = )",
            r"\1",
            EXAMPLE_CONFIG_PATH.read_text(),
            flags=re.MULTILINE,
        )
    )
    return load_config(tmp_path / "full.toml")


def test_example_config_matches_default_rules():
    assert load_config(EXAMPLE_CONFIG_PATH).rules == MonitorRules()


@pytest.mark.parametrize(
    ("right", "wrong", "complaint"),
    [
        ("topic =", "topics =", "topics"),
        ("tables_dir =", "# tables_dir =", "tables_dir"),
        ("# [frame_folder]\n# path", "[frame_folder]\npath", "exactly one"),
        ("radius_km = 30.0", "radius_km = nan", "radius"),
        ("latitude = 34.06454", "latitude = 134", "not a place"),
        ("window_seconds = 60", "window_seconds = 0", "window_seconds"),
    ],
)
def test_invalid_config_raises_descriptive_error(tmp_path, right, wrong, complaint):
    (tmp_path / "wrong.toml").write_text(
        EXAMPLE_CONFIG_PATH.read_text().replace(right, wrong)
    )
    with pytest.raises(ConfigError, match=complaint):
        load_config(tmp_path / "wrong.toml")


def test_kafka_reader_options_match_config(full_config):
    assert full_config.source.reader_options() == {
        "kafka.bootstrap.servers": "broker.example.org:9092",
        "kafka.security.protocol": "SSL",
        "subscribe": "vehicle-sensors",
        "startingOffsets": "earliest",
        "groupIdPrefix": "waytally",
        "maxOffsetsPerTrigger": "5000000",
        "maxRecordsPerPartition": "250000",
    }


def stub_connector(
    monkeypatch: pytest.MonkeyPatch, io_class: type, terminal_method: str, stub
) -> dict:
    """Capture the format, mode and options passed to a reader or writer, and replace `terminal_method` with `stub`."""
    captured = {}
    monkeypatch.setattr(
        io_class, "format", lambda self, name: captured.update(format=name) or self
    )
    monkeypatch.setattr(
        io_class,
        "mode",
        lambda self, name: captured.update(mode=name) or self,
        raising=False,
    )
    monkeypatch.setattr(
        io_class, "options", lambda self, **options: captured.update(options) or self
    )
    monkeypatch.setattr(io_class, terminal_method, stub)
    return captured


def test_kafka_source_starts_from_stored_offsets(spark, monkeypatch, full_config):
    records_df = spark.sql(
        "SELECT 2 AS partition, 40L AS offset, binary('key') AS key, X'00' AS value"
    )
    read_options = stub_connector(
        monkeypatch, DataStreamReader, "load", lambda reader: records_df
    )
    offsets_df = spark.sql("SELECT 2L AS topic_partition, 40L AS next_offset")
    source = replace(full_config.source, partitions=3, starting_offsets="latest")

    assert to_sorted_rows(
        source.frames(spark), "topic_partition", "topic_offset", "payload"
    ) == [(2, 40, b"\x00")]
    assert (
        read_options["format"],
        read_options["subscribe"],
        read_options["startingOffsets"],
    ) == ("kafka", "vehicle-sensors", "latest")
    source.frames(spark, offsets_df)
    assert json.loads(read_options["startingOffsets"]) == {
        "vehicle-sensors": {"0": -2, "1": -2, "2": 40}
    }
    replace(source, partitions=None).frames(spark, offsets_df)
    assert read_options["startingOffsets"] == "earliest"


def test_totals_round_trip_through_cassandra_connector(
    spark, tmp_path, monkeypatch, full_config
):
    (table,), saved_dfs = (
        MonitorOutput.in_parquet(spark, str(tmp_path))
        .with_database(full_config.database)
        .totals,
        [],
    )
    write_options = stub_connector(
        monkeypatch,
        DataFrameWriter,
        "save",
        lambda writer: saved_dfs.append(writer._df),
    )
    read_options = stub_connector(
        monkeypatch, DataFrameReader, "load", lambda reader: saved_dfs[0]
    )
    columns = (
        "'r' AS routeid",
        "'t' AS vehicletype",
        "id AS totalcount",
        "timestamp(id) AS timestamp",
        "'' recorddate",
    )
    table.write(spark.range(3).selectExpr(*columns))

    assert to_sorted_rows(table.read(), "routeid", "totalcount") == [("r", 2)]
    assert write_options == read_options | {"mode": "append"}
    assert (read_options["format"], read_options["table"]) == (
        "org.apache.spark.sql.cassandra",
        "total_traffic",
    )


def test_kafka_records_convert_to_frames_with_unique_ids(spark):
    records_df = spark.range(12).selectExpr(
        "int(id % 3) AS partition",
        "id div 3 AS offset",
        "binary('key') AS key",
        "X'0001' AS value",
    )
    frames_df = frames_from_records(records_df)
    assert frames_df.dtypes == make_dataframe(spark, "sensor_frames", []).dtypes
    assert len(set(to_sorted_rows(frames_df, "message_id"))) == 12
    assert set(to_sorted_rows(frames_df, "message_key", "payload")) == {
        ("key", b"\x00\x01")
    }


def test_schema_registry_caches_lookups_and_raises_on_outage(spark, monkeypatch):
    requested_urls = []

    def fake_urlopen(url: str, timeout: float) -> io.BytesIO:
        requested_urls.append(url)
        if not url.endswith("/7"):
            raise urllib.error.HTTPError(
                url, int(url.rpartition("/")[2]), "", None, None
            )
        return io.BytesIO(json.dumps({"schema": '"string"'}).encode())

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    registry = open_registry(spark, "http://registry.example.org/")
    assert registry.schema_json(7) == registry.schema_json(7) == '"string"'
    assert requested_urls == ["http://registry.example.org/schemas/ids/7"]
    monkeypatch.setattr("time.monotonic", lambda: 0)
    assert (
        registry.schema_json(404) is registry.schema_json(404) is None
        and len(requested_urls) == 2
    )
    monkeypatch.setattr("time.monotonic", lambda: 30)
    assert registry.schema_json(404) is None and len(requested_urls) == 3
    with pytest.raises(urllib.error.HTTPError):
        registry.schema_json(503)


def test_cassandra_sink_stores_latest_sighting_per_vehicle_with_ttl(
    spark, tmp_path, full_config
):
    table = (
        MonitorOutput.in_parquet(spark, str(tmp_path))
        .with_database(full_config.database)
        .sightings
    )
    options = table.writer_options()
    assert (options["keyspace"], options["table"], options["ttl"]) == (
        "traffic",
        "poi_traffic",
        "120",
    )
    assert options["spark.cassandra.connection.host"] == "database.example.org"

    messages = [
        make_message(1, 1, latitude="34.2"),
        make_message(2, 0),
        make_message(3, 0, ""),
        make_message(4, 0, "~"),
    ]
    stored_df = table.as_stored(
        with_expiry(sightings(make_dataframe(spark, "sensor_messages", messages)))
    )
    assert to_sorted_rows(stored_df, "vehicleid", "lat") == [
        ("v1", 34.2),
        ("~", 34.1),
        ("~~", 34.1),
    ]


def test_cql_table_definitions_match_written_columns(
    spark, tmp_path, full_config, capsys
):
    main(["cql", "traffic"])
    definitions = dict(
        re.findall(r"traffic\.(\w+) \(\s*(.*),\n", capsys.readouterr().out)
    )
    output = MonitorOutput.in_parquet(spark, str(tmp_path)).with_database(
        full_config.database
    )
    for table in (*output.totals, output.windows, output.sightings):
        ddl_columns = [
            column.split()[0] for column in definitions[table.layout.name].split(",")
        ]
        assert ddl_columns == [
            name for name in table.layout.columns if name not in BOOKKEEPING_COLUMNS
        ]


def test_cluster_requires_shared_folder_setting():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={SHARED_FOLDER_SETTING: "hdfs:///scratch/"}
    )
    assert shared_folder(configured_session) == "hdfs:///scratch"


def test_cli_lists_all_jobs_with_descriptions(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines[::2]] == sorted(jobs())
    assert all(line.endswith(".") for line in lines[1::2])


def test_cli_parses_and_validates_job_arguments(spark, awkward_dir, tmp_path):
    main(
        [
            "run",
            "poi_radius_profile",
            awkward_dir,
            "step_km=10",
            "largest_km=30",
            "--out",
            f"{tmp_path}/out",
        ]
    )
    assert to_sorted_rows(spark.read.parquet(f"{tmp_path}/out"), "radius_km") == [
        (10,),
        (20,),
        (30,),
    ]
    for invalid_arg in ("steps=10", "step_km=ten"):
        with pytest.raises(SystemExit):
            main(["run", "poi_radius_profile", awkward_dir, invalid_arg])
