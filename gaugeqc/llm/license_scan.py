"""Licence scan: a generalised suffix automaton of licence wording reads every document.

While a text streams through the automaton, each word yields the longest run of words up to it
that also stands in some licence template. Whole base phrases are reported as places; long runs
that follow each other in a template are chained into spans, so a notice is found though words
in it were changed.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeqc.llm.arrow_text import slices, word_hashes
from gaugeqc.sources.tables import read_table

# Phrases that name a licence, with its label.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# The standard notices of common licences, as words, with their labels.
NOTICES = {
    "this program is free software you can redistribute it and or modify it under the terms of the gnu affero"
    " general public license as published by the free software foundation": "agpl",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance"
    " with the license you may obtain a copy of the license at": "apache",
    "redistribution and use in source and binary forms with or without modification are permitted provided that"
    " the following conditions are met": "bsd",
    "distributed under the boost software license version 1 0": "bsl",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "cc by nc 4 0": "cc-by-nc",
    "this work is licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc",
    "cc by nc sa 4 0": "cc-by-nc-sa",
    "cc by sa 4 0": "cc-by-sa",
    "this work is licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa",
    "this program and the accompanying materials are made available under the terms of the eclipse public license": "epl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general"
    " public license as published by the free software foundation": "gpl",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby"
    " granted provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser"
    " general public license as published by the free software foundation": "lgpl",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
    " documentation files the software to deal in the software without restriction including without limitation"
    " the rights to use copy modify merge publish distribute sublicense and or sell copies of the software": "mit",
    "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was"
    " not distributed with this file you can obtain one at": "mpl",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "this software is provided as is without any express or implied warranty in no event will the authors be held"
    " liable for any damages arising from the use of this software": "zlib",
}


class TemplateAutomaton:
    """Suffix automaton of several word sequences, with where each state's words end in them."""

    def __init__(self, templates: list[list[int]]):
        self.arcs: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]
        for number, words in enumerate(templates):
            last = 0
            for position, word in enumerate(words, 1):
                last = self._extend(last, word)
                self.ends[last].add((number, position))
        # Where a run of words ends, its own endings do too.
        for state in sorted(range(1, len(self.arcs)), key=self.length.__getitem__, reverse=True):
            if self.link[state] > 0:
                self.ends[self.link[state]] |= self.ends[state]

    def _add(self, arcs: dict[int, int], link: int, length: int) -> int:
        self.arcs.append(arcs)
        self.link.append(link)
        self.length.append(length)
        self.ends.append(set())
        return len(self.arcs) - 1

    def _split(self, state: int, word: int) -> int:
        """The state that word leads to from state, holding no more words than state and word."""
        target = self.arcs[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._add(dict(self.arcs[target]), self.link[target], self.length[state] + 1)
        self.link[target] = copy
        while state >= 0 and self.arcs[state].get(word) == target:
            self.arcs[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.arcs[last]:
            return self._split(last, word)
        new = self._add({}, 0, self.length[last] + 1)
        while last >= 0 and word not in self.arcs[last]:
            self.arcs[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def statistics(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """For each word, the state and length of the longest run up to it that some template has."""
        state = length = 0
        for word in words:
            while state and word not in self.arcs[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.arcs[state]:
                state, length = self.arcs[state][word], length + 1
            yield state, length


class LicenceScanner:
    def __init__(self, base_phrases: dict[str, str], notices: dict[str, str], least_run: int, least_cover: float):
        templates = [t.split(" ") for t in (*base_phrases, *notices)]
        self.labels = [*base_phrases.values(), *notices.values()]
        self.n_base, self.sizes = len(base_phrases), [len(t) for t in templates]
        self.least_run, self.least_cover = least_run, least_cover
        vocabulary = sorted({w for t in templates for w in t})
        hashes, _ = word_hashes(pa.array([" ".join(vocabulary)]))
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        number = {w: i for i, w in enumerate(vocabulary)}
        numbered = [[number[w] for w in t] for t in templates]
        self.automaton = TemplateAutomaton(numbered)
        # By state: the base phrases that end there, which its shorter endings also name.
        self.phrases: list[set[int]] = [set() for _ in self.automaton.arcs]
        for state in sorted(range(1, len(self.phrases)), key=self.automaton.length.__getitem__):
            whole = {t for t, end in self.automaton.ends[state] if t < self.n_base and end == self.sizes[t] <= self.automaton.length[state]}
            self.phrases[state] = self.phrases[self.automaton.link[state]] | whole
        self.pairs = np.zeros((len(vocabulary), len(vocabulary)), bool)
        for t in numbered:
            self.pairs[t[:-1], t[1:]] = True

    def runs(self, hashes: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, list[int]]]:
        """Stretches of two or more words in which every two neighbours also stand in a template.

        Other words cannot be part of a longer run, so the automaton need not read them.
        """
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        known = np.flatnonzero(self.hashes[at] == hashes)
        words = self.order[at[known]]
        joined = (np.diff(known) == 1) & self.pairs[words[:-1], words[1:]]
        joined &= np.searchsorted(offsets, known[1:], "right") == np.searchsorted(offsets, known[:-1], "right")
        edges = np.flatnonzero(np.diff(np.concatenate([[False], joined, [False]]).astype(np.int8)))
        for first, last in edges.reshape(-1, 2):
            yield int(known[first]), words[first : last + 1].tolist()

    def scan(self, runs: list[tuple[int, list[int]]]) -> tuple[list[dict], list[dict]]:
        """Places of base phrases and spans of notices in the runs of one document."""
        places, matches = [], []
        for start, words in runs:
            seen = [*self.automaton.statistics(words), (0, 0)]
            for i, (state, length) in enumerate(seen[:-1]):
                for phrase in self.phrases[state]:
                    if self.sizes[phrase] <= length:
                        places.append({"label": self.labels[phrase], "start": start + i + 1 - self.sizes[phrase]})
                if length >= self.least_run and seen[i + 1][1] <= length:
                    matches.append((start + i + 1, length, state))
        return places, self._chain(matches)

    def _chain(self, matches: list[tuple[int, int, int]]) -> list[dict]:
        chains: dict[int, list[int]] = {}  # by template: first word, end, end in the template, words covered
        spans, words = [], []

        def close(template: int) -> None:
            first, end, _, covered = chains.pop(template)
            if covered >= self.least_cover * self.sizes[template]:
                spans.append({"label": self.labels[template], "start": first, "end": end, "cover": covered / self.sizes[template]})
                words.append(covered)

        for end, length, state in matches:
            for template in {t for t, _ in self.automaton.ends[state] if t >= self.n_base}:
                stops = sorted(e for t, e in self.automaton.ends[state] if t == template)
                if template in chains:
                    first, last, reached, covered = chains[template]
                    later = [e for e in stops if e > reached]
                    if later and end - last <= self.sizes[template]:
                        new = min(length, later[0] - reached, end - last)
                        chains[template] = [first, end, later[0], covered + new]
                        continue
                    close(template)
                chains[template] = [end - length, end, stops[0], length]
        for template in [*chains]:
            close(template)
        # Related licences share most of their wording: where spans overlap, the closest notice counts.
        kept: list[dict] = []
        for _, span in sorted(zip(words, spans), key=lambda s: (-s[0], -s[1]["cover"], s[1]["label"])):
            if all(span["end"] <= other["start"] or other["end"] <= span["start"] for other in kept):
                kept.append(span)
        return sorted(kept, key=lambda span: span["start"])


@functools.cache
def _scanner(notices: tuple[tuple[str, str], ...], least_run: int, least_cover: float) -> LicenceScanner:
    return LicenceScanner(BASE_PHRASES, dict(notices), least_run, least_cover)


def scan_licences(
    documents: DataFrame, notices: dict[str, str] | None = None, least_run: int = 3, least_cover: float = 0.6
) -> DataFrame:
    """Licence wording in documents (doc_id, text): doc_id, n_words, places and spans.

    Words are runs of digits, letters and characters beyond ASCII, with A-Z lower-cased, counted
    from 0. places are the base phrases (label, start); spans are notices of which runs of
    least_run or more words cover least_cover or more (label, start, end, cover). Of notices that
    overlap, the one with the most words found counts. notices gives the label of each notice to look
    for, written as lower-case words with single spaces; NOTICES unless given. A null text is empty;
    repeated rows stay; other columns are ignored.
    """
    wanted = tuple((NOTICES if notices is None else notices).items())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _scanner(wanted, least_run, least_cover)
        for batch in (part for whole in batches for part in slices(whole, "text")):
            hashes, offsets = word_hashes(batch.column("text"))
            by_document: dict[int, list] = {}
            for start, words in scanner.runs(hashes, offsets):
                document = int(np.searchsorted(offsets, start, "right")) - 1
                by_document.setdefault(document, []).append((start - int(offsets[document]), words))
            found = [scanner.scan(by_document[i]) if i in by_document else ([], []) for i in range(batch.num_rows)]
            places, spans = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.diff(offsets)),
                    pa.array(places, pa.list_(pa.struct({"label": pa.string(), "start": pa.int64()}))),
                    pa.array(spans, pa.list_(pa.struct({"label": pa.string(), "start": pa.int64(), "end": pa.int64(), "cover": pa.float64()}))),
                ],
                ["doc_id", "n_words", "places", "spans"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run,
        "doc_id long, n_words long, places array<struct<label: string, start: long>>, "
        "spans array<struct<label: string, start: long, end: long, cover: double>>",
    )


def licence_labels(documents: DataFrame, notices: dict[str, str] | None = None) -> DataFrame:
    """One row per document: how often and where base phrases stand, all labels, and a score.

    The score is 1 with a base phrase, else the largest covered share of a notice, else 0.
    """
    scanned = scan_licences(documents, notices)
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").alias("first_word"),
        F.array_max("places.start").alias("last_word"),
        joined(F.col("places.label")).alias("base_labels"),
        joined(F.concat("places.label", "spans.label")).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("spans.cover"), F.lit(0.0))).alias("score"),
        "spans",
    )


def licence_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scan the documents table for licence wording."""
    return licence_labels(read_table(spark, folder, "documents"))
