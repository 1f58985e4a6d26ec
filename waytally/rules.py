"""Business rules shared by all jobs: time intervals, the watched point and validation thresholds."""

from __future__ import annotations

import math
from dataclasses import dataclass

MINUTE = 60
HOUR = 3600
DAY = 86400

# Monitor timing, in seconds: the batch interval, the idle timeout for vehicle and running-total state,
# the count window duration and the TTL of a sighting near the watched point.
BATCH_SECONDS = 5
IDLE_SECONDS = 3600
WINDOW_SECONDS = 60
LIFETIME_SECONDS = 120

# Readings beyond these limits are sensor faults.
CLOCK_TOLERANCE_SECONDS = DAY
TOP_SPEED_KMH = 250

# A fuel level increase above this many percentage points counts as a refuel rather than noise.
REFUEL_RISE = 10

# Position changes up to this distance are treated as receiver noise, regardless of elapsed time.
POSITION_NOISE_KM = 1

# A message is late if it arrives more than this long after its event time.
LATE_SECONDS = 600

# Traffic is counted per route and vehicle type.
TRAFFIC_KEY = ("routeid", "vehicletype")


@dataclass(frozen=True)
class WatchedPoint:
    """A circular geofence with optional route and vehicle type substring filters."""

    latitude: float
    longitude: float
    radius_km: float
    routeid: str | None = None
    type_fragment: str | None = None

    def __post_init__(self) -> None:
        if not (abs(self.latitude) <= 90 and abs(self.longitude) <= 180):
            raise ValueError(
                f"({self.latitude}, {self.longitude}) is not a place on the map"
            )
        # Spark sorts NaN above every number, so a NaN radius would match every position.
        if not 0 <= self.radius_km < math.inf:
            raise ValueError(
                f"the radius must be finite and not negative, not {self.radius_km}"
            )


# Default watched point: latitude, longitude and radius in km.
WATCHED_POINT = WatchedPoint(34.06454, -96.594215, 30.0)
