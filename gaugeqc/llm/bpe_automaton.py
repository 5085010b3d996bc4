"""Byte-pair encoding by an automaton compiled from the merge list of a tokenizer file.

An automaton over tokens has a state for every token just read, and an arc `y` leaves state `x`
exactly when the merges would leave `x` and `y` side by side. Each merge `u v -> w` is a gadget
added to it: `w` enters where `u` did, its state copies the arcs of `v`'s, and the arc `v` leaves
the state of `u`. Gadgets are kept as tables of a merge's two parts and its place in the list; an
arc is looked up by following those copies back.

Made deterministic over characters, that automaton reads a word once, without going back. Its
states name the tokens that may be under way, each with the token before it. States and
transitions are compiled when a text first needs them and looked up in tables from then on. The
path that spells a word is its encoding, and the labels of its arcs are the decoded text.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from gaugeqc.llm.memo import Memo
from gaugeqc.sources.tables import read_table

# How byte-level vocabularies write bytes: printable ones as themselves, the others from U+0100 on.
_PRINTABLE = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
_HIDDEN = [b for b in range(256) if b not in _PRINTABLE]
BYTE_CHARS = {b: chr(b) for b in _PRINTABLE} | {b: chr(256 + i) for i, b in enumerate(_HIDDEN)}
_BYTE_TABLE = "".join(BYTE_CHARS[b] for b in range(256))


class MergeAutomaton:
    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], word_end: str, max_states: int = 200_000):
        self.max_states = max_states
        self.labels = {i: token for token, i in vocabulary.items()}
        self.width = max(self.labels) + 1
        self.left, self.right = [*range(self.width)], [*range(self.width)]
        self.born = [-1] * self.width
        self.merged: dict[int, int] = {}
        for place, (u, v) in enumerate(merges):
            whole, u, v = vocabulary[u + v], vocabulary[u], vocabulary[v]
            self.merged[u * self.width + v] = place
            if self.born[whole] < 0:
                self.left[whole], self.right[whole], self.born[whole] = u, v, place
        self.inner = {t: i for t, i in vocabulary.items() if not t.endswith(word_end)}
        self.final = {t.removesuffix(word_end): i for t, i in vocabulary.items() if t.endswith(word_end)}
        self.sizes = {i: len(t) for tokens in (self.inner, self.final) for t, i in tokens.items()}
        self.begun = {t[:n]: t[:n] for tokens in (self.inner, self.final) for t in tokens for n in range(1, len(t))}
        self._clear()

    def _clear(self) -> None:
        """Leave only the state before a word, in which a first token begins."""
        self.start = State(self, ((None, ""),))
        self.states = {self.start.under_way: self.start}

    def has_arc(self, x: int, y: int) -> bool:
        """Whether y may follow x; a copied state has the arcs its original had at that time."""
        born, merged, width = self.born, self.merged, self.width
        before = len(self.left) + len(merged)
        while True:
            if merged.get(x * width + y, before) < before:
                return False
            if born[x] > born[y]:
                before, x = born[x], self.right[x]
            elif born[y] >= 0:
                # A merge takes pairs from left to right, so its own arc is gone for what enters later.
                before, y = born[y] + 1, self.left[y]
            else:
                return True

    def encode(self, word: str) -> tuple[int, ...]:
        """The tokens of a word, read from the states it passes. Beyond max_states, the tables start anew."""
        if len(self.states) > self.max_states:
            self._clear()
        state, passed = self.start, []
        for char in word[:-1]:
            passed.append(state)
            state = state[char]
        passed.append(state)
        token = state.ends.get(word[-1])
        if token is None:
            token = state.ends[word[-1]] = state.completed(self.final, word[-1])
        path, place = [token], len(word) - self.sizes[token]
        while place:
            token = passed[place].token
            path.append(token)
            place -= self.sizes[token]
        path.reverse()
        return tuple(path)


class State(dict):
    """A row of the transition table: the next state for each character, compiled at its first use.

    under_way holds the beginnings of tokens that the characters read so far may end in, longest first,
    each with the token before it; the last one is empty and follows `token`. ends has the last token of
    words that end with a character here.
    """

    __slots__ = ("automaton", "ends", "token", "under_way")

    def __init__(self, automaton: MergeAutomaton, under_way: tuple[tuple[int | None, str], ...]):
        self.automaton, self.under_way, self.token, self.ends = automaton, under_way, under_way[-1][0], {}

    def completed(self, tokens: dict[str, int], char: str) -> int:
        """The token that char completes: the merges leave exactly one behind the tokens before it."""
        for before, part in self.under_way:
            token = tokens.get(part + char)
            if token is not None and (before is None or self.automaton.has_arc(before, token)):
                return token
        raise ValueError(f"the vocabulary has no token for {char!r}")

    def __missing__(self, char: str) -> State:
        begun = self.automaton.begun
        under_way = [(before, begun[part + char]) for before, part in self.under_way if part + char in begun]
        after = (*under_way, (self.completed(self.automaton.inner, char), ""))
        state = self.automaton.states.get(after)
        if state is None:
            state = self.automaton.states[after] = State(self.automaton, after)
        self[char] = state
        return state


class AutomatonTokenizer:
    """Encodes and decodes as the tokenizer file says, for lower-cased word vocabularies.

    Words are remembered, the latest max_words to twice as many of them.
    """

    def __init__(self, path: str, max_words: int = 400_000):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.automaton = MergeAutomaton(model["vocab"], merges, model["end_of_word_suffix"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels = self.automaton.labels | {i: t for t, i in self.special.items()}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.word_pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.words = Memo(self._encode_word, max_words)

    def _encode_word(self, word: str) -> tuple[int, ...]:
        if not (word.isascii() and word.isprintable()):
            word = word.encode().decode("latin-1").translate(_BYTE_TABLE)
        return self.automaton.encode(word)

    def encode(self, text: str) -> list[int]:
        """Token ids of a text."""
        ids: list[int] = []
        for part in self.special_pattern.split(text) if "<|" in text else (text,):
            if part in self.special:
                ids.append(self.special[part])
                continue
            if not part.isascii():
                part = unicodedata.normalize("NFC", part)
            # Character by character, as a whole text has another small sigma at word ends.
            part = "".join(map(str.lower, part)) if "Σ" in part else part.lower()
            ids.extend(chain.from_iterable(map(self.words.__getitem__, self.word_pattern.findall(part))))
        return ids

    def decode(self, ids: list[int]) -> str:
        """The labels of the path, separated by spaces; the vocabulary marks where words end."""
        return " ".join(map(self.labels.__getitem__, ids))


@functools.cache
def _tokenizer(path: str) -> AutomatonTokenizer:
    return AutomatonTokenizer(path)


def encode_texts(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id and the token ids of text (null: none), as an array."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(tokenizer_path).encode
        for batch in batches:
            ids = pa.array([encode(t or "") for t in batch.column(1).to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def token_digests(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode every text and digest both, to compare tokenizers over a whole corpus.

    Returns doc_id, n_tokens, ids_sha256 (decimal ids joined by spaces) and decoded_sha256. A null
    text is empty; repeated rows stay; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path)
        decimal = {i: str(i) for i in tokenizer.labels}
        for batch in batches:
            rows = []
            for text in batch.column(1):
                ids = tokenizer.encode(text.as_py() or "")
                written = " ".join(map(decimal.__getitem__, ids)).encode()
                decoded = tokenizer.decode(ids).encode()
                rows.append((len(ids), hashlib.sha256(written).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *map(pa.array, zip(*rows))], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
                )

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def token_digests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode the documents table with the word vocabulary in TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_digests(read_table(spark, folder, "documents"), path)
