"""gaugeqc: data-quality checks and gap handling for fixed-cadence gauge readings on Spark.

The library lands raw CSV exports of stream and rain gauges into one wide table,
cleans it (station aliases, timestamp parsing, keep-first deduplication), measures
completeness, gaps and blank metrics per station, and applies a gap policy
(interpolate short gaps, exclude damaged days, log long outages).

Every operator is a plain function from DataFrames to a DataFrame built from
built-in Spark SQL expressions, so Catalyst can prune, push down and plan it.
"""

from gaugeqc.config import GapPolicy, METRICS, DEFAULT_POLICY

__all__ = ["GapPolicy", "METRICS", "DEFAULT_POLICY"]
