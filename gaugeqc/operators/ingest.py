"""Landing raw CSV exports, given as lines, into the wide readings table.

Files differ in layout (rain only, stream with or without flow, a combined layout
whose header may miss a comma), so no single CSV schema fits them: a plain
`read.csv` over the folder would apply one file's header to all. Instead every line
is split with built-in string functions, the header (line 1) of each file is
repaired and normalised into a list of column names, and each record binds its
fields to those names by position. Station identity comes from the file name.
Everything is a Spark expression; nothing per file reaches the driver.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeqc.functions import has_text, normalize_identifier, strip_ws
from gaugeqc.operators.joins import attach_totals
from gaugeqc.session import scratch_path

# Columns a record can fill, named as their normalised headers.
RECORD_COLUMNS = ("timestamp", "stage_ft", "flow_cfs", "precipitation_in", "h2o_temperature_c", "quality")

INGEST_COLUMNS = (
    "station_id",
    "station_name",
    "station_type",
    "has_rain_gauge",
    "timestamp",
    "source_file",
    "line_no",
    "stage_ft",
    "flow_cfs",
    "precipitation_in",
    "h2o_temperature_c",
    "quality",
)

# Sensor labels that end an export file name, and the station type each one means.
SENSOR_LABEL_PATTERN = r"^(.*) \((Stream|Rain & Precipitation)\)$"


# Put before names of copied files.
_COPIED = "copy-of-"


def csv_files_only(lines: DataFrame) -> DataFrame:
    """Keep lines of files whose name ends in '.csv' (case-sensitive)."""
    return lines.where(F.col("source_file").endswith(".csv"))


def clean_line(c="line") -> Column:
    """The line without a leading byte-order mark or a final carriage return."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.regexp_replace(col, r"^\x{FEFF}", ""), r"\r\z", "")


def record_fields(line: Column) -> Column:
    """Fields of a record line, split on commas outside double quotes; a doubled quote stands for one.

    A line is cut at its quotes, so every second piece is quoted. Commas in the others become
    line feeds, which no line holds, and an empty piece between two quotes is a doubled quote.
    The line feed put at the end keeps the last piece from looking like one.
    """
    pieces = F.split(F.concat(line, F.lit("\n")), '"', -1)
    marked = F.transform(
        pieces,
        lambda piece, i: F.when(i % 2 == 1, piece)
        .when((piece == "") & (i > 0), F.lit('"'))
        .otherwise(F.replace(piece, F.lit(","), F.lit("\n"))),
    )
    quoted = F.split(F.regexp_replace(F.array_join(marked, ""), r"\n\z", ""), "\n", -1)
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ",", -1))


def export_catalog(lines: DataFrame) -> DataFrame:
    """One row per export file: station_name, station_type, has_rain_gauge, station_id.

    Every '.csv' is removed from the name; a final ' (Stream)' means a stream gauge,
    ' (Rain & Precipitation)' a rain gauge. Without a label the whole name is the
    station and the type is unknown; such files still load.
    """
    files = lines.select("source_file").distinct()
    base = F.replace(F.col("source_file"), F.lit(".csv"), F.lit(""))
    labelled = base.rlike(SENSOR_LABEL_PATTERN)
    name = F.when(labelled, F.regexp_extract(base, SENSOR_LABEL_PATTERN, 1)).otherwise(base)
    label = F.regexp_extract(base, SENSOR_LABEL_PATTERN, 2)
    stype = (
        F.when(labelled & (label == "Stream"), F.lit("stream"))
        .when(labelled, F.lit("rain"))
        .otherwise(F.lit("unknown"))
    )
    return files.select("source_file", name.alias("station_name"), stype.alias("station_type")).select(
        "source_file",
        normalize_identifier("station_name").alias("station_id"),
        "station_name",
        "station_type",
        F.lower("station_name").contains("with rain gauge").cast("int").alias("has_rain_gauge"),
    )


def repair_headers(lines: DataFrame, repairs: DataFrame) -> DataFrame:
    """One row per file: raw header text, repaired text, stripped names and normalised names.

    Each repair is a literal text replacement, applied in repair_id order. The repair
    list is folded over the header inside Spark (it is one small array), so headers
    never travel to the driver.
    """
    rules = repairs.agg(
        F.array_sort(F.collect_list(F.struct("repair_id", "bad_text", "fixed_text"))).alias("_repairs")
    )
    headers = lines.where(F.col("line_no") == 1).select("source_file", clean_line().alias("raw_header"))
    with_rules = attach_totals(headers, rules)
    repaired = F.aggregate(
        F.coalesce(F.col("_repairs"), F.array().cast("array<struct<repair_id:bigint,bad_text:string,fixed_text:string>>")),
        F.col("raw_header"),
        lambda acc, r: F.replace(acc, r["bad_text"], r["fixed_text"]),
    )
    out = with_rules.select("source_file", "raw_header", repaired.alias("header"))
    stripped = F.transform(F.split(F.col("header"), ",", -1), lambda n: strip_ws(n))
    return out.select(
        "source_file",
        "raw_header",
        "header",
        stripped.alias("header_names"),
        F.transform(stripped, lambda n: normalize_identifier(n)).alias("columns"),
    )


def decode_records(lines: DataFrame) -> DataFrame:
    """Record lines (line_no > 1) with their fields; empty lines and rows whose first field holds only white space dropped."""
    recs = lines.where(F.col("line_no") > 1).select("source_file", "line_no", clean_line().alias("_line"))
    recs = recs.where(F.col("_line") != "").withColumn("fields", record_fields(F.col("_line")))
    return recs.where(has_text(F.col("fields")[0])).select("source_file", "line_no", "fields")


def bind_fields(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Bind each record's fields to its file's header names by position.

    A column the file lacks is NULL; a field the row is missing is ''. All other cells are kept
    in `extra` as name and value: further header columns, then fields beyond the header as
    extra_N, N being their zero-based position.
    """
    joined = records.join(headers.select("source_file", "columns"), "source_file")
    cols = []
    for c in RECORD_COLUMNS:
        pos = F.array_position(F.col("columns"), F.lit(c))
        cols.append(F.when(pos == 0, F.lit(None).cast("string")).otherwise(
            F.coalesce(F.get(F.col("fields"), (pos - 1).cast("int")), F.lit(""))
        ).alias(c))
    width = F.greatest(F.size("columns"), F.size("fields"))
    cells = F.transform(
        F.sequence(F.lit(0), width - 1),
        lambda i: F.struct(
            F.coalesce(F.get("columns", i), F.concat(F.lit("extra_"), i.cast("string"))).alias("name"),
            F.coalesce(F.get("fields", i), F.lit("")).alias("value"),
        ),
    )
    extra = F.filter(cells, lambda cell: ~cell["name"].isin(*RECORD_COLUMNS, ""))
    return joined.select("source_file", "line_no", *cols, extra.alias("extra"))


def ingest_exports(
    lines: DataFrame, repairs: DataFrame, keep_extra: bool = False, records: DataFrame | None = None
) -> DataFrame:
    """Land export lines into the wide table with station attributes from each file name.

    With keep_extra, cells without a column of their own come along in `extra`. records are those
    of decode_records unless given.
    """
    csv = csv_files_only(lines)
    headers = repair_headers(csv, repairs)
    bound = bind_fields(decode_records(csv) if records is None else records, headers)
    catalog = export_catalog(csv)
    return bound.join(catalog, "source_file").select(*INGEST_COLUMNS, *["extra"] * keep_extra)


def load_manifest(lines: DataFrame, repairs: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """One row per export file: identity, type, gauge flag, records kept, columns, and
    whether the name was recognised. Header-only files show 0 rows. records are those of
    decode_records unless given."""
    csv = csv_files_only(lines)
    catalog = export_catalog(csv)
    headers = repair_headers(csv, repairs).select("source_file", "columns")
    kept = decode_records(csv) if records is None else records
    counts = kept.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows_loaded"))
    return (
        catalog.join(headers, "source_file", "left")
        .join(counts, "source_file", "left")
        .select(
            "source_file",
            "station_id",
            "station_name",
            "station_type",
            "has_rain_gauge",
            F.coalesce("rows_loaded", F.lit(0)).cast("long").alias("rows_loaded"),
            "columns",
            (F.col("station_type") == "unknown").alias("unrecognised"),
        )
    )


def header_audit(lines: DataFrame, repairs: DataFrame, layouts: DataFrame) -> DataFrame:
    """Per file: header width before and after repair, record widths, and the matching known layout."""
    csv = csv_files_only(lines)
    headers = repair_headers(csv, repairs)
    widths = (
        decode_records(csv)
        .groupBy("source_file")
        .agg(F.min(F.size("fields")).alias("min_row_width"), F.max(F.size("fields")).alias("max_row_width"))
    )
    known = layouts.groupBy("layout_name").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "column_name"))), lambda s: s["column_name"]).alias(
            "header_names"
        )
    )
    # Four layouts of a fixed reference table; one name per distinct column list.
    known = known.groupBy("header_names").agg(F.min("layout_name").alias("matched_layout"))
    files = csv.select("source_file").distinct()
    return (
        files.join(headers, "source_file", "left")
        .join(F.broadcast(known), "header_names", "left")
        .join(widths, "source_file", "left")
        .select(
            "source_file",
            F.size(F.split(F.col("raw_header"), ",", -1)).cast("int").alias("raw_header_width"),
            F.size("header_names").cast("int").alias("repaired_header_width"),
            F.col("min_row_width").cast("int").alias("min_row_width"),
            F.col("max_row_width").cast("int").alias("max_row_width"),
            "matched_layout",
        )
    )


def malformed_export_lines(lines: DataFrame, repairs: DataFrame) -> DataFrame:
    """Record lines that ingest drops or that do not fit their header, with the first reason.

    Reasons in order: empty_line, unbalanced_quote, no_timestamp, short_row, long_row.
    A single final empty field beyond the header width (a trailing comma) is ignored.
    """
    csv = csv_files_only(lines)
    widths = repair_headers(csv, repairs).select("source_file", F.size("columns").alias("_hw"))
    recs = csv.where(F.col("line_no") > 1).select("source_file", "line_no", clean_line().alias("line"))
    joined = recs.join(widths, "source_file").withColumn("_f", record_fields(F.col("line")))
    n = F.size("_f")
    last_empty = F.get(F.col("_f"), (n - 1).cast("int")) == ""
    eff = F.when((n > F.col("_hw")) & last_empty, n - 1).otherwise(n)
    quotes = F.length(F.col("line")) - F.length(F.replace(F.col("line"), F.lit('"'), F.lit("")))
    reason = (
        F.when(F.col("line") == "", F.lit("empty_line"))
        .when(quotes % 2 == 1, F.lit("unbalanced_quote"))
        .when(~has_text(F.col("_f")[0]), F.lit("no_timestamp"))
        .when(eff < F.col("_hw"), F.lit("short_row"))
        .when(eff > F.col("_hw"), F.lit("long_row"))
    )
    return joined.select("source_file", "line_no", reason.alias("reason"), "line").where(F.col("reason").isNotNull())


def export_files(spark, folder: str) -> dict:
    """The '*.csv' files directly in `folder`: name and file status."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    files = {s.getPath().getName(): s for s in found if s.isFile() and s.getPath().getName().endswith(".csv")}
    if not files:
        raise FileNotFoundError(f"no *.csv files in {folder}")
    return files


def scan_exports(spark, folder: str, wanted: set[str] | None = None) -> DataFrame:
    """Read every '*.csv' file directly in `folder`, or those wanted, as (source_file, line_no, line).

    Spark passes over files whose names start with '_' or '.', so those are copied into the
    shared work folder under another name and read from there. Line numbers come from each
    split's start offset and the read order inside the split: lines are numbered within
    (file, split), and each split is offset by the line counts of the file's earlier splits,
    so no file is ever numbered in a single task.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    fs = hadoop.Path(folder).getFileSystem(conf)
    files = [status.getPath() for name, status in export_files(spark, folder).items() if wanted is None or name in wanted]
    names, copies = [], None
    for file in files:
        if file.getName()[0] in "_.":
            copies = copies or scratch_path(spark, "exports")
            copy = hadoop.Path(hadoop.Path(copies), _COPIED + file.getName())
            hadoop.FileUtil.copy(fs, file, copy.getFileSystem(conf), copy, False, conf)
            file = copy
        # Brackets and the like would otherwise be taken for patterns.
        names.append(re.sub(r"([\[\]{}*?\\])", r"\\\1", file.toString()))
    raw = spark.read.text(names, lineSep="\n").select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    within = raw.withColumn("_pos", F.row_number().over(Window.partitionBy("_path", "_block").orderBy("_seq")))
    per_block = raw.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_block.select(
        "_path",
        "_block",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    numbered = within.join(offsets, ["_path", "_block"])
    name = F.element_at(F.split(F.url_decode(F.replace(F.col("_path"), F.lit("+"), F.lit("%2B"))), "/"), -1)
    return numbered.select(
        F.regexp_replace(name, f"^{_COPIED}(?=[_.])", "").alias("source_file"),
        (F.col("_offset") + F.col("_pos")).cast("long").alias("line_no"),
        "line",
    )
