"""The stages of the training-corpus pipeline."""

import random

import numpy as np

import corpus_pipeline
from gaugeqc.llm.packing import ByteTokenizer


def test_packed_corpus_holds_the_token_ids(spark, make, tokenizer_dir):
    texts = ["a river gauge", "word " * 3000, None]
    rows = corpus_pipeline.pack(spark, make(texts), "").toPandas().sort_values("start")
    encode = ByteTokenizer(f"{tokenizer_dir}/byte_bpe_50k.json").encode
    for i, text in enumerate(texts):
        assert b"".join(rows[rows.doc_id == i].ids) == encode(text or "") + np.array([1], "<u4").tobytes()


def test_rows_landed_twice_are_kept_once(spark, make, folder):
    docs = make(["a river gauge reports every quarter of an hour", None, "another text"])
    other = spark.createDataFrame([(2, "an id may stand for two texts")], docs.schema)
    docs.write.parquet(f"{folder}/documents.parquet")
    got = corpus_pipeline.keep_one_of_each_group(spark, docs.union(docs).union(other), folder).collect()
    assert sorted(map(str, got)) == sorted(map(str, docs.union(other).collect()))


def test_near_copies_and_repeated_lines_do_not_reach_the_packed_corpus(spark, folder):
    rng = random.Random(7)
    # Invented languages; each text has lines of 12 words.
    syllables = {"aa": ["ka", "to", "mi", "ra", "lu"], "bb": ["sch", "ung", "er", "ein", "ach"]}
    word = lambda lang: "".join(rng.choices(syllables[lang], k=rng.randint(2, 4)))
    line = lambda lang: " ".join(word(lang) for _ in range(12))
    rows = [(i, "\n".join(line(lang) for _ in range(15)), lang) for i in range(120) for lang in [rng.choice([*syllables])]]
    passage = line("aa")
    for i in range(40):
        lines = rows[i][1].split("\n")
        # A word of every fifth line is another one: still alike as a whole.
        lines = [text if n % 5 else text.rsplit(" ", 1)[0] + " " + word(rows[i][2]) for n, text in enumerate(lines)]
        rows.append((1000 + i, "\n".join(lines), rows[i][2]))
    rows += [(2000 + i, f"{line('aa')}\n{passage}\n{line('aa')}", "aa") for i in range(3)]
    table = [(i, text, lang, "web", len(text)) for i, text, lang in rows]
    spark.createDataFrame(table, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder).toPandas()
    assert set(packed.doc_id) == {i for i, _, _ in rows if i < 1000 or i >= 2000}
    tokens = packed.groupby("doc_id").doc_tokens.first()
    assert tokens[2000] > 1.3 * max(tokens[2001], tokens[2002])
