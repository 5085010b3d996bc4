"""The BPE automaton and packing against the tokenizers library."""

import hashlib
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from gaugeqc.llm.bpe_automaton import AutomatonTokenizer, encode_texts, token_digests
from gaugeqc.llm.packing import ByteTokenizer, pack_documents, plan_packs

# Made up: repeated letters, special tokens as text, other scripts, control characters.
TEXTS = [
    None, "", "The quick brown foxes' tails aren't 12345!!", "aaaa aaa aa a aaaaaaaaaaaaaaa", "ΑΣ ΣΑΣ İstanbul é é",
    "a<|endoftext|>b <|startoftext|> <|other|>", "日本語のテキスト 😀😀\t\x85 z\x00\x1c", "=-=-=-=- llll\r\n  x   y", "ing " * 5000,
]


def texts():
    rng = random.Random(5)
    pieces = ["a", "ab", "th", "e", " ", "  ", "\n", "'s", "É", "Σ", "9", "!", "<|endoftext|>", "日", "ing", "́"]
    return TEXTS + ["".join(rng.choices(pieces, k=rng.randint(1, 14))) for _ in range(3000)]


def test_automaton_encodes_and_decodes_like_the_library(tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    ours, theirs = AutomatonTokenizer(path, max_words=50), Tokenizer.from_file(path)
    for text in texts():
        ids = theirs.encode(text or "", add_special_tokens=False).ids
        assert ours.encode(text or "") == ids, repr(text)
        assert ours.decode(ids) == theirs.decode(ids, skip_special_tokens=False)


def test_automaton_starts_anew_when_its_tables_are_full(tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    ours, theirs = AutomatonTokenizer(path, max_words=1), Tokenizer.from_file(path)
    ours.automaton.max_states = 20
    rng = random.Random(6)
    for _ in range(3000):
        word = "".join(rng.choices("abehilnst", k=rng.randint(1, 30)))
        assert ours.encode(word) == theirs.encode(word, add_special_tokens=False).ids, word
        assert len(ours.automaton.states) <= 20 + 30


def test_token_digests(make, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    theirs = Tokenizer.from_file(path)
    got = {r.doc_id: r for r in token_digests(make(TEXTS, n_tokens=TEXTS), path).collect()}
    for i, text in enumerate(TEXTS):
        ids = theirs.encode(text or "", add_special_tokens=False).ids
        decoded = theirs.decode(ids, skip_special_tokens=False)
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
    assert encode_texts(make(TEXTS), path).where("doc_id = 0").first().ids == []


def test_byte_tokenizer_encodes_like_the_library(tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    ours, theirs = ByteTokenizer(path), Tokenizer.from_file(path)
    for text in texts():
        assert np.frombuffer(ours.encode(text or ""), "<u4").tolist() == theirs.encode(text or "", add_special_tokens=False).ids


def test_very_long_white_space(make, folder, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    blank = " " * 2_000_000
    lengths = {r.doc_id: r.doc_tokens for r in pack_documents(make([f"a{blank}b", f"a{blank}", "\n" * 2_000_000 + "b"]), path, folder).collect()}
    theirs = Tokenizer.from_file(path)
    assert lengths == {i: len(theirs.encode(t, add_special_tokens=False).ids) + 1 for i, t in enumerate([f"a{blank}b", f"a{blank}", "\n" * 2_000_000 + "b"])}


@pytest.mark.parametrize("seed", range(20))
def test_plan_places_every_piece_once(seed):
    rng = random.Random(seed)
    histogram = {rng.randint(1, 64): rng.randint(1, 200) for _ in range(rng.randint(1, 30))}
    packs = plan_packs(histogram, 64)
    placed = {}
    for count, lengths in packs:
        assert count > 0 and sum(lengths) <= 64
        for size in lengths:
            placed[size] = placed.get(size, 0) + count
    assert placed == histogram


def test_packing_keeps_every_token_once(make, folder, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    theirs = Tokenizer.from_file(path)
    rows = pack_documents(make(TEXTS * 3, offset=TEXTS * 3), path, folder, length=64, keep_ids=True).toPandas()
    for i, text in enumerate(TEXTS * 3):
        pieces = rows[rows.doc_id == i].sort_values("start")
        ids = theirs.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(pieces.ids), "<u4").tolist() == ids
        assert [zlib.crc32(p) for p in pieces.ids] == pieces.ids_crc32.tolist() and set(pieces.doc_tokens) == {len(ids)}
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 64
    assert rows.sequence_id.nunique() <= -(-rows.length.sum() // 64) + 2


def test_packing_an_empty_table(make, folder, tokenizer_dir):
    assert pack_documents(make(["x"]).limit(0), f"{tokenizer_dir}/byte_bpe_50k.json", folder).count() == 0
