"""The monitor's settings, and the TOML file that holds them. `conf/monitor.toml` explains every entry."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any

from waytally.rules import WatchedPoint
from waytally.sinks.cassandra import CassandraStore
from waytally.sources.files import FrameFolder
from waytally.sources.kafka import KafkaTopic
from waytally.streaming.monitor import MonitorRules

SOURCES = {"kafka": KafkaTopic, "frame_folder": FrameFolder}


class ConfigError(ValueError):
    """Raised when the configuration is unreadable or invalid."""


@dataclass(frozen=True)
class MonitorConfig:
    """Source, checkpoint and sink configuration for the monitor.

    `registry` is a schema registry URL or the path of a table exported from one. Quarantine and offset tables are
    always written to `tables_dir`, as are the three traffic tables unless `database` is set. Expired sightings are
    purged from `tables_dir` while the monitor runs, unless `keep_expired` is set.
    """

    source: KafkaTopic | FrameFolder
    registry: str
    checkpoint_dir: str
    tables_dir: str
    database: CassandraStore | None = None
    rules: MonitorRules = MonitorRules()
    app_name: str = "waytally monitor"
    state_partitions: int | None = None
    redelivery_seconds: int = 0
    keep_expired: bool = False
    spark: Mapping[str, str] = field(default_factory=dict)


def load_config(path: str | Path) -> MonitorConfig:
    """Load a TOML config file. Missing or unknown keys raise `ConfigError` before Spark starts."""
    try:
        return _parse_config(tomllib.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise ConfigError(f"{path}: {error}") from error


def _parse_config(raw_config: dict[str, Any]) -> MonitorConfig:
    sources = [
        source_cls(**raw_config.pop(section))
        for section, source_cls in SOURCES.items()
        if section in raw_config
    ]
    if len(sources) != 1:
        raise ValueError(
            f"exactly one of the sections {' and '.join(SOURCES)} is needed"
        )
    database = (
        CassandraStore(**raw_config.pop("cassandra"))
        if "cassandra" in raw_config
        else None
    )
    rules = raw_config.pop("rules", {})
    if "point" in rules:
        rules["point"] = WatchedPoint(**rules["point"])
    return MonitorConfig(
        source=sources[0], database=database, rules=MonitorRules(**rules), **raw_config
    )
