"""Rank vehicles by how anomalous their sensor readings are relative to the fleet.

Each check passes or fails per message. Healthy devices fail every check occasionally, so the baseline is estimated
from the data: the fleet's failure rate per check, with all vehicles weighted equally. A vehicle's surprise for a
check is the log-likelihood ratio of its failure rate against that baseline. It grows with the sample size, so one
failure in two messages scores far lower than fifty in a hundred.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    desc,
    greatest,
    isnull,
    lit,
    log,
    log1p,
    struct,
    try_divide,
    unix_millis,
    when,
)

from waytally.models.features import vehicle_deltas
from waytally.rules import HOUR, MINUTE, POSITION_NOISE_KM, REFUEL_RISE, TOP_SPEED_KMH
from waytally.session import cut_lineage
from waytally.sources.tables import read_table

CLOCK_OFFSET_MS = MINUTE * 1000

# For message intervals in this range, reported and GPS-derived speed should agree to within SPEED_MISMATCH_KMH.
COMPARABLE_STEP_SECONDS = (10, 300)
SPEED_MISMATCH_KMH = 50

# Clamp fleet rates away from 0 and 1, where any deviation would give an infinite log-likelihood ratio.
MIN_RATE = 1e-6


def _fault_checks() -> dict[str, Column]:
    """Map each check name to a column that is true on failure and null where the check does not apply."""
    km, hours = col("step_km"), col("step_hours")
    is_jump = km > greatest(hours * TOP_SPEED_KMH, lit(POSITION_NOISE_KM))
    is_comparable = (hours * HOUR).between(*COMPARABLE_STEP_SECONDS) & ~is_jump
    return {
        "clock_unusable": isnull("device_ms"),
        "clock_offset": F.abs(unix_millis("arrived_at") - col("device_ms"))
        > CLOCK_OFFSET_MS,
        "position_unusable": isnull("lat"),
        "position_jump": when(hours.isNotNull(), is_jump),
        "speed_unusable": isnull("speed"),
        "speed_mismatch": when(
            is_comparable,
            F.abs(try_divide(km, hours) - col("speed")) > SPEED_MISMATCH_KMH,
        ),
        "fuel_unusable": isnull("fuellevel"),
        "fuel_jump": when(hours < 1, col("fuel_change") < -REFUEL_RISE),
    }


def faulty_sensor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all vehicles by an anomaly score over their clock, position, speed and fuel readings.

    `score` is ln(1 + total surprise) rounded to three decimals, and ties share a `rank`. `main_fault` is the check
    with the highest surprise, or null if none of the vehicle's failure rates exceeds the fleet's. The per-check
    columns hold the vehicle's failure rates.
    """
    checks = _fault_checks()
    failure_flags = {name: failed.cast("double") for name, failed in checks.items()}
    vehicle_stats = cut_lineage(
        vehicle_deltas(read_table(spark, data_dir, "sensor_messages"))
        .withColumns(failure_flags)
        .groupBy("vehicleid")
        .agg(
            count("*").alias("messages"),
            *(avg(name).alias(name) for name in checks),
            *(count(name).alias(f"{name}_trials") for name in checks),
        )
    )
    fleet_rates = vehicle_stats.select(
        *(avg(name).alias(name) for name in checks)
    ).first()
    surprise_cols = {
        f"{name}_surprise": _surprise(name, fleet_rates[name] or 0) for name in checks
    }
    faults = [
        struct(col(f"{name}_surprise").alias("size"), lit(name).alias("name"))
        for name in checks
    ]
    main_fault = greatest(*faults)
    scored = vehicle_stats.withColumns(surprise_cols).withColumns(
        {
            "score": F.round(log1p(sum(map(col, surprise_cols))), 3),
            "main_fault": when(main_fault["size"] > 0, main_fault["name"]),
        }
    )
    ranked = scored.join(broadcast(_rank_scores(scored)), "score")
    return ranked.select(
        "rank", "vehicleid", "score", "main_fault", "messages", *checks
    )


def _surprise(check_name: str, fleet_rate: float) -> Column:
    rate = col(check_name)
    trials = col(f"{check_name}_trials")
    baseline = min(max(fleet_rate, MIN_RATE), 1 - MIN_RATE)
    pass_term = when(rate < 1, (1 - rate) * log((1 - rate) / (1 - baseline))).otherwise(
        0.0
    )
    return when(
        rate > baseline, trials * F.abs(rate * log(rate / baseline) + pass_term)
    ).otherwise(0.0)


def _rank_scores(scored: DataFrame) -> DataFrame:
    """Rank the distinct scores.

    The unpartitioned window is safe: a log rounded to three decimals has under 50,000 values at any fleet size.
    """
    cumulative_count = F.sum("count").over(Window.orderBy(desc("score")))
    return (
        scored.groupBy("score")
        .count()
        .select("score", (cumulative_count - col("count") + 1).alias("rank"))
    )
