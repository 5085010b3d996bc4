"""Constants and the tunable gap policy shared by all operators."""

from __future__ import annotations

from dataclasses import dataclass

# The four measurement columns of the wide readings table, in report order.
METRICS = ("stage_ft", "flow_cfs", "precipitation_in", "h2o_temperature_c")

# Columns of the clean readings table, in output order.
CLEAN_COLUMNS = (
    "station_id",
    "station_name",
    "station_type",
    "has_rain_gauge",
    "timestamp",
    "ts",
    "source_file",
    "line_no",
    "loaded_at",
    "stage_ft",
    "flow_cfs",
    "precipitation_in",
    "h2o_temperature_c",
    "quality",
)


@dataclass(frozen=True)
class GapPolicy:
    """Cadence and gap thresholds, all in seconds.

    cadence: nominal spacing of readings (15 minutes).
    gap_threshold: consecutive readings strictly further apart than this form a gap.
        20 minutes rather than 15 so that logger jitter does not count as loss.
    short_max / medium_max: a gap up to and including short_max is short (filled by
        interpolation), up to and including medium_max is medium, beyond is long.
    """

    cadence: int = 900
    gap_threshold: int = 1200
    short_max: int = 7200
    medium_max: int = 86400

    def __post_init__(self) -> None:
        if self.gap_threshold < self.cadence:
            raise ValueError("gap_threshold must be at least one cadence")
        if not (0 < self.short_max <= self.medium_max):
            raise ValueError("class limits must satisfy 0 < short_max <= medium_max")

    @property
    def slots_per_day(self) -> int:
        return 86400 // self.cadence


DEFAULT_POLICY = GapPolicy()
