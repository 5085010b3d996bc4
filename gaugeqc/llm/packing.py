"""Packing tokenised documents into training sequences of one length with little padding.

Documents are cut into pieces of at most the sequence length. Shortest-pack-first works on the
histogram of piece lengths, never on the pieces: lengths are placed longest first, each into the
emptiest packs that take it, and only counts of equal packs are kept. Pieces then find their
place by their rank among the pieces of their length.
"""

from __future__ import annotations

import functools
import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gaugeqc.llm.arrow_text import slices
from gaugeqc.llm.bpe_automaton import BYTE_CHARS
from gaugeqc.llm.memo import releasing_memory
from gaugeqc.session import scratch_path
from gaugeqc.sources.tables import read_table

# The usual split of byte-level vocabularies: contractions, words, numbers, marks, white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The split takes memory for each character of white space; longer runs of it need another encoder.
_WHITE_SPACE = re.compile(r"\s{100000}")
_RANKS_PER_GROUP = 1_000_000


class ByteTokenizer:
    """Token ids, as little-endian 32-bit integers, by the byte-level vocabulary of a tokenizer file."""

    def __init__(self, path: str):
        self.path = path
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        to_byte = {char: byte for byte, char in BYTE_CHARS.items()}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(map(to_byte.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    @functools.cached_property
    def plain(self) -> Tokenizer:
        """A slower encoder with the same ids."""
        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, text: str) -> bytes:
        if len(text) >= 100_000 and _WHITE_SPACE.search(text):
            return np.array(self.plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()


@functools.cache
def _tokenizer(path: str) -> ByteTokenizer:
    return ByteTokenizer(path)


def token_pieces(
    documents: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 1, keep_ids: bool = False
) -> DataFrame:
    """Tokenise documents, put end_id after each and cut them into pieces of at most length tokens.

    Returns doc_id, start, length, ids_crc32 and doc_tokens, with keep_ids also ids (binary,
    little-endian 32-bit integers).
    """
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * keep_ids
    end = np.array([end_id], "<u4").tobytes()

    @releasing_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(tokenizer_path).encode
        for batch in (part for whole in batches for part in slices(whole, "text")):
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                for start in range(0, len(ids), 4 * length):
                    piece = ids[start : start + 4 * length]
                    row = (doc, start // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4)
                    rows.append((*row, piece) if keep_ids else row)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if i == 5 else pa.int64()) for i, c in enumerate(zip(*rows))], names)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, ", ".join(f"{n} {'binary' if n == 'ids' else 'long'}" for n in names)
    )


def plan_packs(histogram: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Packs for a histogram of lengths: how many packs hold which lengths, in order."""
    open_packs: dict[int, list[tuple[int, tuple[int, ...]]]] = {}
    for size in sorted(histogram, reverse=True):
        left = histogram[size]
        for free in sorted((f for f in open_packs if f >= size), reverse=True):
            packs = open_packs.pop(free)
            while packs and left:
                count, lengths = packs.pop()
                # Packs take as many of this length as fit while there are any.
                fits = min(free // size, -(-left // count))
                used = min(count, left // fits)
                open_packs.setdefault(free - fits * size, []).append((used, lengths + (size,) * fits))
                left -= used * fits
                if used < count:
                    packs.append((count - used, lengths))
            if packs:
                open_packs.setdefault(free, []).extend(packs)
            if not left:
                break
        fits = capacity // size
        if left >= fits:
            open_packs.setdefault(capacity - fits * size, []).append((left // fits, (size,) * fits))
        if left % fits:
            open_packs.setdefault(capacity - left % fits * size, []).append((1, (size,) * (left % fits)))
    return [pack for packs in open_packs.values() for pack in packs]


def _places(packs: list[tuple[int, tuple[int, ...]]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """By length and first rank (one sorted key): where runs of equally long pieces go."""
    rows, next_rank, sequence = [], {}, 0
    for count, lengths in packs:
        offset = 0
        for size in lengths:
            rank = next_rank.get(size, 0)
            rows.append(((size << 44) + rank, rank, sequence, offset))
            next_rank[size] = rank + count
            offset += size
        sequence += count
    return tuple(np.array(sorted(rows), np.int64).reshape(-1, 4).T)


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add sequence_id and offset to pieces (doc_id, start, length), which must be a stored table.

    Only the histogram, at most capacity rows, and the plan made from it pass the driver.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    if not histogram:
        return pieces.selectExpr("*", "0L AS sequence_id", "0L AS offset")
    keys, ranks, sequences, offsets = _places(plan_packs(histogram, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, (length.to_numpy() << 44) + rank.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": sequences[at] + rank.to_numpy() - ranks[at], "offset": offsets[at]})

    # Ranks are counted in groups of limited size, as a third of all pieces may be equally long.
    # Pieces that carry their ids are up to capacity times as large.
    per_group = max(_RANKS_PER_GROUP // capacity, 1) if "ids" in pieces.columns else _RANKS_PER_GROUP
    groups = max(histogram.values()) // per_group + 1
    pieces = pieces.withColumn("rank_group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    earlier = Window.partitionBy("length").orderBy("rank_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = pieces.groupBy("length", "rank_group").count()
    before = sizes.select("length", "rank_group", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("ranks_before"))
    within = Window.partitionBy("length", "rank_group").orderBy("doc_id", "start")
    ranked = pieces.withColumn("rank", F.row_number().over(within) - 1).join(before, ["length", "rank_group"])
    placed = ranked.withColumn("place", place("length", F.col("rank") + F.col("ranks_before")))
    return placed.select(*(c for c in pieces.columns if c != "rank_group"), "place.sequence_id", "place.offset")


def pack_documents(
    documents: DataFrame, tokenizer_path: str, folder: str, length: int = 2048, keep_ids: bool = False
) -> DataFrame:
    """Pack whole documents into sequences: one row for each piece, with its sequence and offset.

    A null or empty text is the end token alone; repeated rows are packed each. Sequences start
    at offset 0 without holes, and what is missing up to length is padding.
    """
    token_pieces(documents, tokenizer_path, length, keep_ids=keep_ids).write.parquet(folder)
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"] + ["ids"] * keep_ids
    return pack_pieces(documents.sparkSession.read.parquet(folder), length).select(columns)


def pack_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the documents table into sequences of 2048 tokens with the byte vocabulary in TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, folder, "documents"), path, scratch_path(spark, "packing"))
