"""Finding test items in training documents against brute force over small made-up texts."""

import random
import re

import pytest

from gaugeqc.llm.decontamination import find_test_items, longest_matches, remove_affected


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(texts, items, window):
    """Words, covered words and items of each text."""
    out = []
    for text in texts:
        words, hit, held = words_of(text), set(), set()
        for name, item in items:
            item = words_of(item)
            size = min(window, len(item))
            windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
            for i in range(len(words)):
                if tuple(words[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    held.add(str(name))
        out.append((len(words), len(hit), sorted(held)))
    return out


def made_up(seed):
    """Few different words, so that windows recur; copies of items, of parts of them, and odd texts."""
    rng = random.Random(seed)
    words = ["elm", "Ash", "\u00f1o", "\u6728", "7", "oak"]
    text = lambda n: " ".join(rng.choices(words, k=n))
    items = [(i, text(rng.choice([2, 3, 5, 9, 14]))) for i in range(30)] + [(30, None), (31, "..."), (7, "fir"), (32, "elm elm elm elm elm")]
    texts = [text(rng.choice([0, 1, 4, 30, 200])) for _ in range(60)] + [None, "", "fir", "FIR, fir", "elm " * 500, "it ends with elm"]
    texts += [f"{text(5)} yew {item} yew {text(5)}" for _, item in items[:9]] * 2
    return texts, items


@pytest.mark.parametrize("window,block_bytes,shard", [(5, 10**6, 10**6), (10, 10**6, 100), (4, 300, 1000)])
def test_windows_of_brute_force(spark, make, window, block_bytes, shard):
    texts, items = made_up(window)
    table = spark.createDataFrame(items, "item_id long, text string")
    found = find_test_items(make(texts, items=texts), table, window, block_bytes, shard).collect()
    assert [(r.n_words, r.n_hit, r["items"]) for r in sorted(found, key=lambda r: r.doc_id)] == brute_force(texts, items, window)


def test_longest_matches_and_removal(spark, make):
    item = "one two three four five six seven eight nine ten eleven twelve"
    texts = ["x two three four five six seven eight nine ten eleven y", f"so: {item}!", "one two three", None, item[4:] + " " + item[:40]]
    docs = make(texts, lang=texts)
    docs = docs.union(spark.createDataFrame([(1, "another text with that id", None)], docs.schema))
    found = find_test_items(docs, spark.createDataFrame([("a", item), (None, "so")], "item_id string, text string"))
    assert sorted(map(tuple, longest_matches(found).collect())) == [("", 0, 1, 1, 0), ("a", 0, 12, 1, 1)]
    assert sorted((r.doc_id, r.text) for r in remove_affected(docs, found).collect() if r.text) == [(1, "another text with that id"), (2, texts[2])]
    assert remove_affected(docs, found).count() == 3


def test_empty_tables(spark, make):
    none = spark.createDataFrame([], "item_id long, text string")
    got = find_test_items(make(["a text"]), none).collect()
    assert [(r.n_words, r.n_hit, r["items"], r.matches) for r in got] == [(2, 0, [], [])]
    assert find_test_items(make(["x"]).limit(0), none).count() == 0
