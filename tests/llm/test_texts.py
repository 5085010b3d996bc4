"""Line deduplication, licence scan, language identification, archives and chat formatting."""

import base64
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from gaugeqc.llm.chat_format import conversation_digests, format_conversations, read_turns
from gaugeqc.llm.language_id import identify_languages, train_models
from gaugeqc.llm.license_scan import BASE_PHRASES, NOTICES, licence_labels
from gaugeqc.llm.line_dedup import patience_blocks, remove_repeated_lines, repeats
from gaugeqc.llm.warc_archive import archive_pages, read_records, restore_records, write_archive

LONG = [" ".join(f"{name}{i}" for i in range(12)) for name in ("alpha", "beta", "gamma", "delta")]


def test_repeated_blocks_go_from_the_later_document(make, folder):
    texts = [
        "\n".join(["start", *LONG[:2], "end"]), None, "", "\n".join(["other", LONG[1], LONG[0], "end"]), "\n".join(["start", *LONG[:2], "end"]),
        "end\nstart\nx", "\n".join([LONG[2], LONG[2], "x"]), LONG[2], "short line",
        "short line", "\n".join(["x", "1 2 3 4", "5 6 7 8", "9 10 11", "y"]), "\n".join(["z", "1 2 3 4", "5 6 7 8", "9 10 11", "w"]),
    ]
    got = {r.doc_id: r for r in remove_repeated_lines(make(texts, lines_removed=texts, repeated=texts), folder).collect()}
    expected = {**dict(enumerate(texts)), 3: "other\nend", 4: "", 7: "", 11: "z\nw"}
    assert {i: r.text for i, r in got.items()} == expected
    assert (got[3].lines_removed, got[3].repeats_of, got[0].repeats_of) == (2, [0], [])
    assert got[3].repeated == texts[3]


def test_a_block_of_frequent_short_lines_is_found(make, folder):
    lines = "1 2 3 4 5 6", "7 8 9 10 11 12"
    # The first documents with either line don't have both in a row.
    texts = [*lines, *("\nx\n".join(lines) for _ in range(10)), "\n".join(["y", *lines]), "\n".join(["z", *lines])]
    texts[2:12] = [f"{text}\n{i}" for i, text in enumerate(texts[2:12])]
    got = {r.doc_id: r for r in remove_repeated_lines(make(texts), folder).collect()}
    assert (got[13].text, got[13].repeats_of, got[12].text) == ("z", [12], texts[12])


@pytest.mark.parametrize("seed", range(10))
def test_patience_blocks_are_common_and_in_order(seed):
    rng = random.Random(seed)
    a, b = ([rng.randint(0, 12) for _ in range(rng.randint(0, 30))] for _ in range(2))
    end_a = end_b = 0
    for i, j, size in patience_blocks(a, b):
        assert i >= end_a and j >= end_b and a[i : i + size] == b[j : j + size]
        end_a, end_b = i + size, j + size
    assert patience_blocks(a, a) == ([(0, 0, len(a))] if a else [])


def test_a_long_line_is_found_behind_a_short_one_in_another_order():
    short, long = 256 + 1, 512 + 12  # the last eight bits count the words
    assert [*repeats([short, long], [long, 768 + 1, short], 10)] == [(0, 1)]
    assert [*repeats([256, long], [long, 768 + 1, 256], 10)] == [(0, 1)]


@pytest.mark.parametrize("seed", range(30))
def test_repeats_cover_all_common_runs(seed):
    rng = random.Random(seed)
    lines = [256 * i + rng.choice([0, 1, 3, 4, 12]) for i in range(1, 9)]
    a, b = ([rng.choice(lines) for _ in range(rng.randint(0, 25))] for _ in range(2))
    runs = [(i, j) for i in range(len(b)) for j in range(i + 1, len(b) + 1) if sum(x % 256 for x in b[i:j]) >= 10]
    common = [(i, j) for i, j in runs if any(a[k : k + j - i] == b[i:j] for k in range(len(a)))]
    got = [*repeats(a, b, 10)]
    assert set(got) <= set(common)
    # Lines without words may stay at the edge of a block.
    assert {k for i, j in common for k in range(i, j) if b[k] % 256} == {k for i, j in got for k in range(i, j) if b[k] % 256}


def test_licence_places_match_a_plain_search(make):
    rng = random.Random(2)
    words = sorted({w for t in (*BASE_PHRASES, *NOTICES) for w in t.split()}) + ["é", "x"]
    texts = [None, "", "CC-BY", "MIT License MIT license", "the apache", "license", "Gnu  GENERAL\npublic, license apache license"]
    texts += [" ".join(rng.choice([rng.choice(words), rng.choice([*BASE_PHRASES])]) for _ in range(rng.randint(1, 40))) for _ in range(300)]
    got = {r.doc_id: r for r in licence_labels(make(texts, labels=texts)).collect()}
    for i, text in enumerate(texts):
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [(k, label) for p, label in BASE_PHRASES.items() for k in range(len(found)) if found[k : k + len(p.split())] == p.split()]
        starts = [k for k, _ in places]
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(found), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert 0 <= r.score <= 1 and set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))


def test_licence_notices_are_found_though_words_changed(make):
    notice = next(t for t, label in NOTICES.items() if label == "isc")
    changed = notice.replace("modify", "alter").replace("copies", "versions")
    got = licence_labels(make(["before " + changed + " after", notice[:60], "plain text"])).orderBy("doc_id").collect()
    assert [r.labels for r in got] == ["isc", "", ""]
    assert 0.8 < got[0].score < 1 and got[0].spans[0].start == 1


def test_frequent_passages_are_cut_without_their_first_document(make, folder):
    # Made-up passage of two short lines and a long one, in more documents than are aligned; others share a part of it.
    passage = "level and flow of today\n\nas the gauge reports them\n" + " ".join(f"word{i}" for i in range(12))
    texts = [f"head {i}\n{passage}\ntail {i}" for i in range(12)]
    texts += [f"other\n{passage.splitlines()[-1]}", f"level and flow of today\nof its own {passage}"]
    got = {r.doc_id: r for r in remove_repeated_lines(make(texts), folder).collect()}
    assert got[0].text == texts[0]
    assert all((got[i].text, got[i].lines_removed, got[i].repeats_of) == (f"head {i}\ntail {i}", 4, [0]) for i in range(1, 12))
    assert got[12].text == "other" and got[13].text == "level and flow of today\nof its own level and flow of today\n"


def test_texts_that_share_an_id_lose_only_their_own_repeats(spark, folder):
    line = lambda name: " ".join(f"{name}{i}" for i in range(12))
    rows = [(1, line("a")), (2, f"{line('a')}\n{line('b')}"), (2, f"{line('c')}\n{line('d')}"), (2, f"{line('c')}\n{line('d')}"), (2, None)]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), folder).collect()
    assert sorted((r.text or "", r.lines_removed) for r in got) == sorted([(line("a"), 0), (line("b"), 1), (rows[2][1], 0), (rows[2][1], 0), ("", 0)])


def test_the_closest_of_related_licences_counts(make):
    free = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} License as published by the Free Software Foundation"
    texts = [free.format(f"{kind}General Public") for kind in ("", "Lesser ", "Affero ")]
    texts += [" ".join(texts), "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"]
    got = licence_labels(make(texts)).orderBy("doc_id").collect()
    assert [r.labels for r in got] == ["gpl", "lgpl", "agpl", "agpl,gpl,lgpl", "cc-by-sa"]
    own = licence_labels(make(["data of the river office may be used by anyone", texts[1]]), {"data of the river office may be used freely": "river"})
    assert [r.labels for r in own.orderBy("doc_id").collect()] == ["river", ""]


def test_languages_of_held_out_texts_and_rejection(make):
    rng = random.Random(4)
    # Invented languages: each has syllables of its own.
    syllables = {"aa": ["ka", "to", "mi", "ra"], "bb": ["sch", "ung", "er", "ein"], "cc": ["é", "eau", "oi", "on"]}
    say = lambda s: " ".join("".join(rng.choices(s, k=rng.randint(1, 4))) for _ in range(rng.randint(1, 200)))
    langs = [rng.choice([*syllables]) for _ in range(600)]
    texts = [say(syllables[lang]) for lang in langs]
    models = train_models(make(texts[:400], lang=langs[:400]))
    odd = [None, "", "123 !?", "xq vz wj " * 50]
    got = {r.doc_id: r for r in identify_languages(make(texts[400:] + odd, score=texts[400:] + odd), models).collect()}
    right = sum(got[i].lang_pred == lang for i, lang in enumerate(langs[400:]))
    assert right >= 195 and not any(got[i].rejected for i in range(200))
    assert [(got[i].lang_pred, got[i].score) for i in (200, 201, 202)] == [("und", 0.0)] * 3
    assert all(got[i].rejected for i in range(200, 204)) and got[203].lang_pred in syllables


def test_a_language_with_one_labelled_document_gets_a_model(make):
    texts = ["the river rises after rain", "der Fluss steigt nach dem Regen"] * 10
    for i in range(20):
        langs = ["en" if k != i else "de" for k in range(20)]
        assert train_models(make(texts, lang=langs)).languages == ["de", "en"]


def test_languages_without_any_label(make):
    models = train_models(make(["some text"], lang=[None]))
    assert [r.lang_pred for r in identify_languages(make(["some text"]), models).collect()] == ["und"]


def test_archive_keeps_each_payload_once_and_gives_records_back(spark, folder):
    pages = [(1, "http://a/?x=1\r\nX: y", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "u", "né\r\n\r\nend"), (2, None, "same")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    got = sorted(archive_pages(table, folder + "/a").collect())
    digest = lambda text: base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
    same = (4, digest("same"))
    assert [tuple(r) for r in got] == [
        (1, *same, "revisit", 2), (2, *same, "response", None), (2, *same, "response", None), (3, 0, digest(""), "revisit", 4),
        (4, 0, digest(""), "response", None), (5, 10, digest(pages[4][2]), "response", None),
    ]
    records = table.select(F.col("page_id").alias("record_id"), "url", F.encode("html", "UTF-8").alias("payload"))
    archive = write_archive(records, folder + "/b")
    assert archive.payloads.count() == 3
    back = {r.record_id: r for r in read_records(restore_records(archive)).collect()}
    assert back[1].url == "http://a/?x=1%0D%0AX: y" and bytes(back[5].payload).decode() == pages[4][2]


@pytest.fixture
def small_batches(spark):
    """Arrow batches of a few rows, so that conversations go on from one to the next."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "16")
    yield
    spark.conf.set(name, before)


def test_conversations_come_back_unchanged(spark, small_batches):
    rng = random.Random(6)
    # Made up: texts full of the template's own control strings.
    marks = ["<turn>", "</turn>", "\\", "\n", "n", "é", "### Assistant:", "<", "user"]
    rows = [(i % 7 if i % 7 else None, i, rng.choice(["user", "assistant", None, "a\nb\\n"]), "".join(rng.choices(marks, k=rng.randint(0, 9)))) for i in range(300)]
    rows.append((3, 400, "assistant", None))
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    for part_bytes in (32_000_000, 500):
        formatted = format_conversations(table, part_bytes=part_bytes)
        got = {r.conv_id: r for r in conversation_digests(formatted).collect()}
        assert len(got) == 7
        for conv, r in got.items():
            turns = [(role or "", text or "") for c, _, role, text in sorted(rows, key=lambda r: r[1]) if c == conv]
            said = "".join(text for role, text in turns if role == "assistant")
            assert r.n_turns == len(turns) and r.loss_chars == len(said)
            assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
            assert r.loss_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert format_conversations(table).count() == 7 < formatted.count()
    assert read_turns(b"<turn>user\nhi</turn>\n") == [(b"user", b"hi")]
