"""Sources and sinks: the input tables, raw export folders, and table writes."""

from gaugeqc.sources.exports import read_exports, stream_exports
from gaugeqc.sources.sinks import read_versions, write_table
from gaugeqc.sources.tables import read_table

__all__ = ["read_exports", "read_table", "read_versions", "stream_exports", "write_table"]
