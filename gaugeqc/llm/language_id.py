"""Language identification by interpolated Kneser-Ney character models, one per language.

A model is a few sorted arrays: hashes of letter sequences with their probabilities, and hashes
of contexts with the weight left to shorter ones. A text gets the language whose model needs the
fewest bits per letter; if even that one needs far more than texts of that language do, the text is rejected.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeqc.llm.arrow_text import mix, slices, span_hashes
from gaugeqc.llm.memo import releasing_memory
from gaugeqc.sources.tables import read_table

_STEP = np.uint64(0xD6E8FEB86659FD93)
_UNSEEN = np.log2(1 / 100_000)  # what is left for a letter is spread over about as many as there are
_SLICE_BYTES = 500_000  # of texts judged at once; it takes some 200 times as much memory
_JUDGEMENT = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())])
_LETTER = np.zeros(sys.maxunicode + 1, bool)


def _letters() -> np.ndarray:
    if not _LETTER[ord("a")]:
        _LETTER[:] = [chr(c).isalpha() for c in range(len(_LETTER))]
    return _LETTER


def split_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all texts in lower case, starts and ends of their words, and offsets of each text's words."""
    texts = [t.lower() for t in texts]
    points = np.frombuffer("\n".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    inside = np.zeros(len(points) + 2, bool)
    inside[1:-1] = _letters()[points]
    edges = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)
    lengths = np.array([len(t) + 1 for t in texts], np.int64)
    return points, edges[:, 0], edges[:, 1], np.searchsorted(edges[:, 0], np.concatenate([[0], np.cumsum(lengths)]))


def sequence_hashes(points: np.ndarray, starts: np.ndarray, ends: np.ndarray, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of the 1 to order last symbols at every symbol of the words, and each word's first one.

    A word has order - 1 marks before its letters and one behind them.
    """
    sizes = ends - starts + order
    first = np.cumsum(sizes) - sizes
    symbols = np.zeros(int(sizes.sum()), np.uint64)
    lengths = ends - starts
    steps = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    symbols[np.repeat(first + order - 1, lengths) + steps] = points[np.repeat(starts, lengths) + steps]
    hashes = [mix(symbols + np.uint64(1))]
    for back in range(1, order):
        shifted = np.zeros_like(symbols)
        shifted[back:] = symbols[:-back]
        hashes.append(mix(hashes[-1] * _STEP + shifted + np.uint64(1)))
    return hashes, first


@dataclass
class KneserNeyModel:
    order: int
    sequences: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)  # by length - 1: hashes, log2 of p
    contexts: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)  # by length: hashes, log2 of the rest

    @classmethod
    def fit(cls, words: tuple[np.ndarray, np.ndarray, np.ndarray], counts: np.ndarray, order: int) -> KneserNeyModel:
        hashes, first = sequence_hashes(*words, order)
        sizes = words[2] - words[1] + 1
        at = np.repeat(first + order - 1 - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))
        tables, weights = [], np.repeat(counts, sizes)
        for n in range(order, 0, -1):
            keys, where, inverse = np.unique(hashes[n - 1][at], return_index=True, return_inverse=True)
            seen = np.bincount(inverse, weights)
            at = at[where]
            tables.append((keys, seen, hashes[n - 2][at - 1] if n > 1 else np.zeros(len(at), np.uint64), at))
            # A shorter sequence counts once for each symbol seen before it.
            weights = np.ones(len(at))
        model, lower = cls(order), None
        for n, (keys, seen, context, at) in enumerate(reversed(tables), 1):
            once, twice = (seen == 1).sum(), (seen == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            names, inverse = np.unique(context, return_inverse=True)
            total, kinds = np.bincount(inverse, seen), np.bincount(inverse)
            rest = discount * kinds / total
            shorter = 2.0**_UNSEEN if n == 1 else lower[1][np.searchsorted(lower[0], hashes[n - 2][at])]
            p = (seen - discount) / total[inverse] + rest[inverse] * shorter
            lower = keys, p
            model.sequences.append((keys, np.log2(p)))
            model.contexts.append((names, np.log2(rest)))
        return model

    def bits(self, hashes: list[np.ndarray], at: np.ndarray) -> np.ndarray:
        """Bits that each symbol at positions `at` takes after those before it."""
        out, left = np.zeros(len(at)), np.arange(len(at))
        for n in range(self.order, 0, -1):
            keys, logs = self.sequences[n - 1]
            sought = hashes[n - 1][at[left]]
            found = np.minimum(np.searchsorted(keys, sought), len(keys) - 1)
            hit = keys[found] == sought
            out[left[hit]] -= logs[found[hit]]
            left = left[~hit]
            names, rest = self.contexts[n - 1]
            sought = hashes[n - 2][at[left] - 1] if n > 1 else np.zeros(len(left), np.uint64)
            found = np.minimum(np.searchsorted(names, sought), len(names) - 1)
            out[left] -= np.where(names[found] == sought, rest[found], 0)
        out[left] -= _UNSEEN
        return out


@dataclass
class LanguageModels:
    languages: list[str]
    models: list[KneserNeyModel]
    limits: np.ndarray | None = None  # bits per letter by language and number of binary digits of the letter count

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per letter of each text under each model, and its number of letters."""
        points, starts, ends, offsets = split_words(texts)
        letters = np.concatenate([[0], np.cumsum(ends - starts)])
        counts = letters[offsets[1:]] - letters[offsets[:-1]]
        if not len(starts) or not self.models:
            return np.zeros((len(texts), len(self.models))), counts
        # Equal words take equal bits, so each is scored once.
        _, where, inverse = np.unique(span_hashes(points, starts, ends), return_index=True, return_inverse=True)
        order = self.models[0].order
        hashes, first = sequence_hashes(points, starts[where], ends[where], order)
        sizes = ends[where] - starts[where] + 1
        breaks = np.cumsum(sizes) - sizes
        at = np.repeat(first + order - 1 - breaks, sizes) + np.arange(int(sizes.sum()))
        sums = np.zeros((len(starts) + 1, len(self.models)))
        for i, model in enumerate(self.models):
            np.cumsum(np.add.reduceat(model.bits(hashes, at), breaks)[inverse], out=sums[1:, i])
        return (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(counts, 1)[:, None], counts


def _length_class(letters: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(letters, 1)).astype(int), 31)


def train_models(
    documents: DataFrame,
    documents_per_language: int = 1000,
    characters_per_document: int = 20_000,
    order: int = 4,
    margin: float = 1.4,
    least_letters: int = 100,
) -> LanguageModels:
    """Fit a model per value of lang on a bounded sample of documents (doc_id, text, lang).

    The sample holds about documents_per_language texts of each language, chosen by a hash of
    doc_id, up to characters_per_document of each. A quarter of it, but never all texts of a
    language, sets the rejection limits: margin times the most bits per letter that texts of that
    length or longer need. Texts of fewer than least_letters say too little to be rejected.
    """
    labelled = documents.where("lang IS NOT NULL AND text IS NOT NULL")
    counts = labelled.groupBy("lang").agg(F.count("*").alias("documents"))
    chosen = F.pmod(F.xxhash64("doc_id"), F.col("documents")) < documents_per_language
    # One row per language, and every language has a whole model in memory later.
    sample = labelled.join(F.broadcast(counts), "lang").where(chosen).select(
        "doc_id", "lang", F.left("text", F.lit(characters_per_document)).alias("text")
    ).toPandas().sort_values(["doc_id", "lang"])
    test = np.array([zlib.crc32(b"%d" % d) % 4 == 0 for d in sample["doc_id"]], bool)
    # The longest text of a language stays for its model if all were set aside.
    sizes = sample["text"].str.len().to_numpy()
    for rows in sample.groupby("lang").indices.values():
        if test[rows].all():
            test[rows[sizes[rows].argmax()]] = False
    languages, models = [], []
    for language, texts in sample[~test].groupby("lang")["text"]:
        points, starts, ends, _ = split_words([*texts])
        if len(starts):
            _, where, repeats = np.unique(span_hashes(points, starts, ends), return_index=True, return_counts=True)
            languages.append(language)
            models.append(KneserNeyModel.fit((points, starts[where], ends[where]), repeats, order))
    trained = LanguageModels(languages, models)
    if models and test.any():
        known = sample[test & sample["lang"].isin(languages).to_numpy()]
        entropies, letters = trained.entropies([*known["text"]])
        bits = pd.Series(entropies.min(axis=1)).groupby([entropies.argmin(axis=1), _length_class(letters)]).max()
        limits = np.full((len(models), 32), -np.inf)
        for (language, size), value in bits.items():
            limits[language, size] = value * margin
        # Short texts vary more than long ones, so a limit holds for all shorter texts too, and
        # the one for the longest texts seen for still longer ones.
        limits = np.maximum.accumulate(limits[:, ::-1], axis=1)[:, ::-1]
        longest = np.where(np.isfinite(limits), limits, np.inf).min(axis=1)
        trained.limits = np.where(np.isfinite(limits), limits, longest[:, None])
        trained.limits[:, : int(np.log2(least_letters)) + 1] = np.inf
    return trained


def identify_languages(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Add lang_pred, score and rejected to documents with a text column.

    lang_pred is `und` for texts that are null or have no letter, which are also rejected. The
    score is the winner's share of the likelihood of twenty letters, 0 for `und`. Every text is
    read whole; repeated rows are judged alike, and columns named like the new ones are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(models)

    @releasing_memory
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        models = shared.value
        names = np.array([*models.languages, "und"], object)
        for texts in batches:
            parts = [pa.array([], _JUDGEMENT)]
            for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text", _SLICE_BYTES):
                bits, letters = models.entropies([t or "" for t in part.column(0).to_pylist()])
                if not models.models:
                    bits = np.zeros((len(bits), 1))
                best = bits.argmin(axis=1)
                least = bits[np.arange(len(best)), best]
                score = 1 / np.exp2(20 * (least[:, None] - bits)).sum(axis=1)
                unknown = (letters == 0) | (not models.models)
                rejected = unknown.copy()
                if models.limits is not None:
                    rejected |= least > models.limits[best, _length_class(letters)]
                columns = names[np.where(unknown, -1, best)], np.where(unknown, 0.0, score), rejected
                parts.append(pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _JUDGEMENT)], fields=[*_JUDGEMENT]))
            yield pa.concat_arrays(parts)

    # Marked so that a later filter on one of the fields does not judge every text twice.
    judge = F.arrow_udf(judge, "lang_pred string, score double, rejected boolean").asNondeterministic()
    kept = [c for c in documents.columns if c not in ("lang_pred", "score", "rejected", "judged")]
    judged = documents.select(*kept).withColumn("judged", judge("text"))
    return judged.select(*kept, "judged.lang_pred", "judged.score", "judged.rejected")


def held_out() -> F.Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def identify_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, having learned from four fifths of them."""
    documents = read_table(spark, folder, "documents")
    models = train_models(documents.where(~held_out()))
    judged = identify_languages(documents.select("doc_id", "text"), models)
    return judged.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
