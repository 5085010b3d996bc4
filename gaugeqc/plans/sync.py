"""Keeping the clean readings table in step with a folder whose export files come, change and go."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeqc.config import CLEAN_COLUMNS
from gaugeqc.functions import parse_reading_time
from gaugeqc.operators.clean import clean_readings
from gaugeqc.operators.ingest import INGEST_COLUMNS, export_files, ingest_exports, scan_exports
from gaugeqc.plans.load import file_records, stamp_load
from gaugeqc.session import join_path, scratch_path
from gaugeqc.sources.sinks import read_versions, write_table
from gaugeqc.streaming.merge import MONTH, in_months, with_month

FILE = "file_key"
FILES = "source_file string, length long, modified long, digest string, records long, months array<date>"


def _with_markers(rows: DataFrame, partition: str, kind: str, values: list) -> DataFrame:
    """Add an otherwise empty row for each partition, so that one left without rows is replaced too."""
    return rows.unionByName(rows.sparkSession.createDataFrame([(v,) for v in values], f"{partition} {kind}"), allowMissingColumns=True)


def sync_export_folder(
    folder: str, repairs: DataFrame, rules: DataFrame, out_dir: str, loaded_at: dt.datetime | None = None
) -> DataFrame:
    """Make the clean table in out_dir what load_export_folder would make of the folder as it now stands.

    Only files that are new, or whose size or time of change differ, are read, and only those with
    other lines than before are loaded. The rows of every file are kept apart in `<out_dir>/landed`,
    so rows that had lost to those of a removed or replaced file come back. Only months that such files
    have or had rows in are settled again. loaded_at is the instant of the run that first read a file's
    present content. A run that fails, or finds no exports or no records, leaves the table as it was;
    what it had begun, the next run repeats. Returns the clean columns and extra. After a change of
    repairs or rules, start with a new out_dir.
    """
    spark = repairs.sparkSession
    landed_path, files_path, table = (join_path(out_dir, name) for name in ("landed", "files", "readings"))
    listed = {name: (status.getLen(), status.getModificationTime()) for name, status in export_files(spark, folder).items()}
    # One row per file, as in the listing.
    stored = read_versions(spark, files_path, FILES)
    before = {r["source_file"]: r for r in stored.collect()} if stored is not None else {}
    suspect = {name for name, state in listed.items() if name not in before or (before[name]["length"], before[name]["modified"]) != state}

    changed, digests = set(), {}
    if suspect:
        copy = join_path(scratch_path(spark, "sync"), "lines")
        scan_exports(spark, folder, suspect).write.parquet(copy)
        lines = spark.read.parquet(copy)
        summed = F.sum(F.xxhash64("line_no", "line").cast("decimal(38,0)"))
        per_file = lines.groupBy("source_file").agg(F.concat_ws(":", F.count("*"), summed).alias("digest"))
        digests = {name: "" for name in suspect} | {r["source_file"]: r["digest"] for r in per_file.collect()}
        changed = {name for name in suspect if name not in before or before[name]["digest"] != digests[name]}
    gone = (before.keys() - listed.keys()) | (changed & before.keys())
    files = {name: (name, *listed[name], digests.get(name, row["digest"]), row["records"], row["months"]) for name, row in before.items() if name in listed}

    landed = None
    if changed:
        lines = lines.where(F.col("source_file").isin(sorted(changed)))
        padded = file_records(lines, repairs)[3]
        when = loaded_at or dt.datetime.now(dt.timezone.utc)
        rows = stamp_load(ingest_exports(lines, repairs, True, padded), when).withColumn("ts", parse_reading_time("timestamp"))
        copy = join_path(scratch_path(spark, "sync"), "landed")
        with_month(rows).drop("ts").withColumn(FILE, F.xxhash64("source_file")).write.parquet(copy)
        landed = spark.read.parquet(copy)
        found = {r["source_file"]: r for r in landed.groupBy("source_file").agg(F.count("*").alias("n"), F.collect_set(MONTH).alias("months")).collect()}
        for name in changed:
            row = found.get(name)
            files[name] = (name, *listed[name], digests[name], row["n"] if row else 0, row["months"] if row else [])
    if not any(records for *_, records, _ in files.values()):
        raise ValueError(f"no records in the *.csv files of {folder}; the existing table is left unchanged")

    if changed or gone:
        months = sorted({m for name in gone for m in before[name]["months"]} | {m for name in changed for m in files[name][5]})
        keys = [r[0] for r in spark.createDataFrame([(n,) for n in sorted(changed | gone)], "n string").select(F.xxhash64("n")).collect()]
        if landed is None:
            landed = read_versions(spark, landed_path).limit(0)
        rows = _with_markers(landed.select(*INGEST_COLUMNS, "loaded_at", "extra", MONTH, FILE), FILE, "long", keys)
        landed = write_table(rows.hint("rebalance", FILE), landed_path, [FILE], update=True)
        settled = clean_readings(landed.where(F.col("source_file").isNotNull() & in_months(MONTH, months)), rules, keep=("extra",))
        if months:
            rows = _with_markers(with_month(settled), MONTH, "date", months).hint("rebalance", MONTH, "station_id")
            write_table(rows.sortWithinPartitions(MONTH, "station_id", "ts"), table, [MONTH], update=True)
    if changed or gone or suspect:
        # Last, so that a run stopped before it is repeated.
        write_table(spark.createDataFrame(list(files.values()), FILES).coalesce(1), files_path)
    return read_versions(spark, table).where("station_id IS NOT NULL").select(*CLEAN_COLUMNS, "extra")
