"""A folder of CSV exports as a Spark data source, for batch reads and for streams.

Files are cut into pieces that tasks read side by side. A piece does not know how many lines come
before it, so the source numbers lines within their piece, and number_lines() turns that into line
numbers of the file from one count per piece. A stream's offset is the listing of the folder, so each
batch holds the files that are new or were written again since the last one, always as a whole.
"""

from __future__ import annotations

import codecs
import io
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

_SCHEMA = pa.schema([("source_file", pa.string()), ("piece", pa.int64()), ("line_in_piece", pa.int64()), ("line", pa.string())])
_PIECE_BYTES = 64 * 2**20
_BATCH_BYTES = 4 * 2**20


@dataclass
class Piece(InputPartition):
    """The lines of a file that begin at or after byte start and before byte stop."""

    name: str
    start: int
    stop: int


def _batch(name: str, piece: Piece, first: int, lines: list[bytes]) -> pa.RecordBatch:
    texts = [line.removesuffix(b"\n").decode("utf-8", "replace") for line in lines]
    numbers = pa.array(range(first, first + len(lines)), pa.int64())
    same = [pa.repeat(pa.scalar(name), len(lines)), pa.repeat(pa.scalar(piece.start, pa.int64()), len(lines))]
    return pa.RecordBatch.from_arrays([*same, numbers, pa.array(texts, pa.string())], schema=_SCHEMA)


class _Folder:
    """Lists the '*.csv' files directly in a folder and reads pieces of them."""

    def __init__(self, options: dict[str, str]):
        self.location = options["path"]
        self.piece_bytes = int(options.get("piecebytes", _PIECE_BYTES))

    def listing(self) -> dict[str, list[int]]:
        """Size and time of the last change of each file."""
        files, path = fs.FileSystem.from_uri(self.location)
        found = files.get_file_info(fs.FileSelector(path))
        return {f.base_name: [f.size, f.mtime_ns or 0] for f in found if f.is_file and f.base_name.endswith(".csv")}

    def pieces(self, listing: dict[str, list[int]]) -> list[Piece]:
        return [
            Piece(name, start, min(start + self.piece_bytes, size))
            for name, (size, _) in sorted(listing.items())
            for start in range(0, size, self.piece_bytes)
        ]

    def read(self, piece: Piece) -> Iterator[pa.RecordBatch]:
        files, path = fs.FileSystem.from_uri(self.location)
        with io.BufferedReader(files.open_input_file(f"{path.rstrip('/')}/{piece.name}"), 2**20) as file:
            at, marked = piece.start, len(codecs.BOM_UTF8)
            if at == 0:
                # A byte-order mark is no part of the first line.
                at = marked if file.peek(marked).startswith(codecs.BOM_UTF8) else 0
                file.seek(at)
            else:
                # The line that holds the byte before this piece began in an earlier one.
                file.seek(at - 1)
                at += len(file.readline()) - 1
            first, held, size = 1, [], 0
            while at < piece.stop and (line := file.readline()):
                held.append(line)
                at, size = at + len(line), size + len(line)
                if size >= _BATCH_BYTES:
                    yield _batch(piece.name, piece, first, held)
                    first, held, size = first + len(held), [], 0
            if held:
                yield _batch(piece.name, piece, first, held)


class _Reader(_Folder, DataSourceReader):
    def partitions(self) -> list[Piece]:
        pieces = self.pieces(self.listing())
        if not pieces:
            raise FileNotFoundError(f"no *.csv files with content in {self.location}")
        return pieces


class _StreamReader(_Folder, DataSourceStreamReader):
    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        return self.listing()

    def partitions(self, start: dict, end: dict) -> list[Piece]:
        return self.pieces({name: state for name, state in end.items() if start.get(name) != state})


class ExportSource(DataSource):
    """Format gauge_exports: source_file, piece, line_in_piece and line of every '*.csv' file directly in path.

    path is a URI. Option pieceBytes sets how much of a file one task reads (64 MB). Lines end at line feeds;
    bytes that are no UTF-8 become replacement characters. Empty files have no lines.
    """

    @classmethod
    def name(cls) -> str:
        return "gauge_exports"

    def schema(self) -> str:
        return "source_file string, piece bigint, line_in_piece bigint, line string"

    def reader(self, schema) -> DataSourceReader:
        return _Reader(self.options)

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _StreamReader(self.options)


def number_lines(lines: DataFrame) -> DataFrame:
    """The lines of the source as source_file, line_no and line, numbered from 1 in each file."""
    counts = lines.groupBy("source_file", "piece").agg(F.max("line_in_piece").alias("n"))
    before = F.sum("n").over(Window.partitionBy("source_file").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("source_file", "piece", F.coalesce(before, F.lit(0)).alias("before"))
    numbered = lines.join(starts, ["source_file", "piece"])
    return numbered.select("source_file", (F.col("before") + F.col("line_in_piece")).alias("line_no"), "line")


def _uri(spark: SparkSession, folder: str) -> str:
    """The folder as Spark itself would find it: a path without a scheme lies in the default file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toUri().toString()


def read_exports(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Every line of the '*.csv' files directly in folder: source_file, line_no and line."""
    spark.dataSource.register(ExportSource)
    return number_lines(spark.read.format("gauge_exports").options(**options).load(_uri(spark, folder)))


def stream_exports(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """A stream of the files that arrive in folder or are written again; number_lines() takes its batches.

    Files should appear under their '.csv' name once they are complete. One written in place is read
    as far as it goes, and again from its start when it has grown.
    """
    spark.dataSource.register(ExportSource)
    return spark.readStream.format("gauge_exports").options(**options).load(_uri(spark, folder))
