"""Joins and searches against brute force over small made-up rows."""

import random
import re

import numpy as np
import pytest

from gaugeqc.llm.embedding_dedup import embedding_links
from gaugeqc.llm.groups import connected_components
from gaugeqc.llm.hamming_search import binary_codes, nearest_codes
from gaugeqc.llm.jaccard_join import jaccard_join


def components(ids, links):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_chains_stars_and_loops(spark, folder):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 20)] + [(7, 7), (300, 200), (200, 250), (250, 300)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long"), folder).collect())
    nodes = {n for a, b in links for n in (a, b)}
    assert got == components(nodes, links)


def near_copies(seed):
    """Invented texts with exact copies, copies with a few other words, and texts shorter than a shingle."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "...", "one two", "One, two!", "one two three"]
    for _ in range(25):
        base = rng.choices(words, k=rng.randint(5, 150))
        for _ in range(rng.randint(1, 6)):
            copy = [w if rng.random() > 0.02 else rng.choice(words) for w in base]
            texts += [" ".join(copy)] * rng.randint(1, 3)
    return texts


@pytest.mark.parametrize("seed", [1, 2])
def test_jaccard_join_finds_the_links_of_brute_force(make, folder, seed):
    texts = near_copies(seed)
    sets = []
    for text in texts:
        words = re.findall(r"[a-z0-9]+", (text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 5 * len(a & b) >= 4 * len(a | b)]
    got = {r.doc_id: r for r in jaccard_join(make(texts, kept=texts), folder).collect()}
    root = components(range(len(texts)), links)
    assert {i: r.class_id for i, r in got.items()} == root
    assert {i: r.n_links for i, r in got.items()} == {i: sum(i in link for link in links) for i in root}
    assert all(r.kept == (r.class_id == i) for i, r in got.items())


def test_splitting_a_large_group_does_not_multiply_its_rows(spark, make, folder):
    rng = random.Random(4)
    # Made-up near copies: one text of 300 words, each time with another word in one place.
    base = [f"w{i}" for i in range(300)]
    texts = []
    for i in range(200):
        at = rng.randrange(300)
        texts.append(" ".join([*base[:at], f"other{i}", *base[at + 1 :]]))
    got = jaccard_join(make(texts), folder).collect()
    assert {(r.n_links, r.class_id) for r in got} == {(199, 0)}
    first, *later = [spark.read.parquet(f"{folder}/level-{level}").count() for level in (1, 2, 3)]
    assert first > 200 and max(later) <= first


def test_jaccard_join_of_an_empty_table(make, folder):
    assert jaccard_join(make(["x"]).limit(0), folder).count() == 0


def vectors(n, dimensions=16):
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(n, dimensions))
    rows[n // 2 :] = rows[rng.integers(0, n // 8, n - n // 2)] + rng.normal(scale=0.12, size=(n - n // 2, dimensions))
    rows[-5:] = rows[0]
    return rows


def test_embedding_links_match_brute_force(spark, folder):
    rows = vectors(700)
    labels = [i % 3 if i % 50 else None for i in range(len(rows))]
    odd = [(1000, 0, None), (1001, 0, [0.0] * 16), (1002, 0, [float("nan")] * 16), (1003, 0, [None] * 16), (1004, 0, [float("inf")] * 16), (1005, 0, [1.0] * 3)]
    data = [(i, labels[i], row.tolist()) for i, row in enumerate(rows)] + odd
    table = spark.createDataFrame(data, "vec_id long, label int, embedding array<double>").repartition(3)
    got = {r.vec_id: r for r in embedding_links(table, folder).collect()}
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.93
    links = [(i, j) for i, j in zip(*np.nonzero(np.triu(close, 1))) if labels[i] is not None and labels[i] == labels[j]]
    root = components([d[0] for d in data], links)
    assert len(links) > 100
    assert {i: r.component_id for i, r in got.items()} == root
    assert {i: r.n_links for i, r in got.items()} == {i: sum(i in link for link in links) for i in root}


@pytest.mark.parametrize("shard_rows", [50, 10_000])
def test_nearest_codes_match_brute_force(spark, shard_rows):
    rows = vectors(400, 40)
    data = [(i, row.tolist()) for i, row in enumerate(rows)] + [(900, None), (901, []), (902, [None] * 40)]
    codes = binary_codes(spark.createDataFrame(data, "vec_id long, embedding array<double>").repartition(3))
    got = {}
    for r in nearest_codes(codes, codes.where("vec_id % 9 = 0"), k=7, shard_rows=shard_rows, block_queries=20).orderBy("rank").collect():
        got.setdefault(r.vec_id, []).append((r.distance, r.neighbour_id))
    bits = rows > 0
    for i in range(0, 400, 9):
        assert got.pop(i) == sorted((int((bits[i] != bits[j]).sum()), j) for j in range(400) if j != i)[:7]
    assert not got


def test_links_of_a_label_larger_than_a_piece(spark, folder):
    rng = np.random.default_rng(3)
    # Groups of five vectors around a centre each, some of them just below the limit.
    centres = np.repeat(rng.normal(size=(700, 24)), 5, axis=0)
    vectors = centres + rng.normal(size=centres.shape) * rng.uniform(0, 0.4, (len(centres), 1))
    table = spark.createDataFrame([(i, "a", v.tolist()) for i, v in enumerate(vectors)], "vec_id long, label string, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = np.triu(unit @ unit.T >= 0.93, 1)
    expected = (linked | linked.T).sum(axis=1)
    got = {r.vec_id: r for r in embedding_links(table, folder).collect()}
    assert [got[i].n_links for i in range(len(vectors))] == expected.tolist()
    assert all(got[a].component_id == got[b].component_id for a, b in np.argwhere(linked))


def test_repeated_and_missing_ids_in_a_search(spark):
    bits = [[1.0 if i >> b & 1 else -1.0 for b in range(16)] for i in range(8)]
    rows = [(i, row) for i, row in enumerate(bits)]
    codes = binary_codes(spark.createDataFrame(rows + rows[:4] + [(None, bits[0])], "vec_id long, embedding array<double>"))
    got = sorted((r.vec_id, r["rank"], r.neighbour_id, r.distance) for r in nearest_codes(codes, codes.where("vec_id = 0 OR vec_id IS NULL"), k=4).collect())
    assert got == [(0, 1, 1, 1), (0, 2, 2, 1), (0, 3, 4, 1), (0, 4, 3, 2)]
    assert nearest_codes(codes.limit(0), codes).count() == 0 and nearest_codes(codes, codes.limit(0)).count() == 0
