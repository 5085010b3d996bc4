"""Records of export files whose quoted fields may hold line breaks, read in many tasks per file.

Whether a line starts inside a quoted field depends on all lines before it. But a line only ever maps
the two states it may start in to two states it may end in, and such maps can be joined in any
grouping. So chunks of lines are first reduced to one map each, these few are followed from the
start of the file, and then all chunks know how they begin.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable, Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LONGEST_FIELD = 2**31 - 1
# Stands for a carriage return while the csv module reads, which would take it for the end of a record.
_RETURN = "\x00"
_BYTE_ORDER_MARK = "﻿"

# Whole fields up to a last one whose quote stays open. A quote opens a field only as its first character.
_QUOTED = '"[^"]*+(?:""[^"]*+)*+'
_ENDS_OPEN = f'^(?:(?:{_QUOTED}"[^,]*+|[^",][^,]*+|),)*+{_QUOTED}\\z'


def file_records(lines: Iterable[tuple[str, int, str]]) -> Iterator[tuple[int, list[str]]]:
    """The number of the first line and the fields of each record; lines are (source_file, line_no, line) of one file."""
    read: list[int] = []

    def texts() -> Iterator[str]:
        for _, number, line in lines:
            text = line.removeprefix(_BYTE_ORDER_MARK) if number == 1 else line
            read.append(number)
            yield text.replace("\r", _RETURN) + "\n"

    csv.field_size_limit(_LONGEST_FIELD)
    for fields in csv.reader(texts()):
        fields = [field.replace(_RETURN, "\r") for field in fields]
        yield read[0], [*fields[:-1], *(field.removesuffix("\r") for field in fields[-1:])]
        read.clear()


def _follow(steps: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Join each step's map of states with those of all steps before it in its group.

    A map is fixed (the state it always ends in, or null) and turns (whether it swaps the two
    states). Adds the joined map as fixed_so_far and turns_so_far.
    """
    so_far = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    counted = steps.withColumn("turned", F.sum(F.col("turns").cast("int")).over(so_far))
    last = F.last(F.when(F.col("fixed").isNotNull(), F.struct("fixed", "turned")), ignorenulls=True).over(so_far)
    since = F.col("turned") - F.coalesce(F.col("last.turned"), F.lit(0))
    fixed = F.col("last.fixed") != (since % 2 == 1)
    return counted.withColumn("last", last).withColumns({"fixed_so_far": fixed, "turns_so_far": since % 2 == 1}).drop("turned", "last")


def record_starts(lines: DataFrame, chunk_lines: int) -> DataFrame:
    """Add record, the line_no on which the record of each line starts, and chunk, its own chunk of lines."""
    text = F.when(F.col("line_no") == 1, F.regexp_replace("line", f"^{_BYTE_ORDER_MARK}", "")).otherwise(F.col("line"))
    from_outside, from_inside = text.rlike(_ENDS_OPEN), F.concat(F.lit('"'), text).rlike(_ENDS_OPEN)
    # Without a quote, a line ends in the state it starts in.
    quoted = F.col("line").contains('"')
    steps = lines.select(
        "*",
        F.floor(F.col("line_no") / chunk_lines).alias("chunk"),
        F.when(quoted & (from_outside == from_inside), from_outside).alias("fixed"),
        (quoted & from_outside & ~from_inside).alias("turns"),
    )
    within = _follow(steps, ["source_file", "chunk"], "line_no")
    chunks = within.groupBy("source_file", "chunk").agg(
        F.max_by("fixed_so_far", "line_no").alias("fixed"), F.max_by("turns_so_far", "line_no").alias("turns")
    )
    in_file = Window.partitionBy("source_file").orderBy("chunk")
    followed = _follow(chunks, ["source_file"], "chunk")
    after = F.coalesce("fixed_so_far", "turns_so_far")  # a file starts outside
    starts = followed.select("source_file", "chunk", F.coalesce(F.lag(after).over(in_file), F.lit(False)).alias("inside"))

    in_chunk = Window.partitionBy("source_file", "chunk").orderBy("line_no")
    ends_inside = F.coalesce(F.col("fixed_so_far"), F.col("inside") != F.col("turns_so_far"))
    known = within.join(starts, ["source_file", "chunk"]).withColumn("ends_inside", ends_inside)
    outside = ~F.coalesce(F.lag("ends_inside").over(in_chunk), F.col("inside"))
    opened = known.withColumn("opened", F.when(outside, F.col("line_no")))
    # A record may have started in an earlier chunk.
    latest = opened.groupBy("source_file", "chunk").agg(F.max("opened").alias("opened"))
    earlier = F.max("opened").over(in_file.rowsBetween(Window.unboundedPreceding, -1))
    carried = latest.select("source_file", "chunk", earlier.alias("carried"))
    so_far = F.max("opened").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0))
    return opened.withColumn("record", so_far).join(carried, ["source_file", "chunk"]).select(
        *lines.columns, "chunk", F.coalesce("record", "carried").alias("record")
    )


def quoted_records(lines: DataFrame, chunk_lines: int = 20_000) -> DataFrame:
    """source_file, line_no and fields of every record, headers included.

    A double quote opens a quoted field only as its first character. Commas and line breaks up to
    the closing quote belong to the field, a doubled quote stands for one, and other quotes are
    plain text. line_no is the record's first line. A task reads the records that start in one
    chunk of chunk_lines lines. A quote that is never closed makes the rest of its file one record.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for (file, _), own in groupby(rows, key=lambda row: (row[0], row[3])):
            for records in batched(file_records(row[:3] for row in own), 10_000):
                numbers, fields = zip(*records)
                columns = [pa.array([file] * len(numbers)), pa.array(numbers, pa.int64()), pa.array(fields, pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays(columns, ["source_file", "line_no", "fields"])

    started = record_starts(lines.select("source_file", "line_no", "line"), chunk_lines)
    owned = started.select("source_file", "line_no", "line", F.floor(F.col("record") / chunk_lines).alias("part"))
    ordered = owned.repartition("source_file", "part").sortWithinPartitions("source_file", "part", "line_no")
    return ordered.mapInArrow(run, "source_file string, line_no long, fields array<string>")
