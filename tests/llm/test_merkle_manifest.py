"""The manifest of hash trees against a plain computation."""

import hashlib
import random

import pytest

from gaugeqc.llm.merkle_manifest import proof_digests, verify_documents, write_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, path string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def fold(nodes):
    """The root of a list of digests and each one's siblings."""
    proofs, where = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        starts = range(0, len(nodes), 16)
        for start in starts:
            for i in range(start, min(start + 16, len(nodes))):
                for leaf in where[i]:
                    proofs[leaf] += nodes[start:i] + nodes[i + 1 : start + 16]
        where = [sum(where[start : start + 16], []) for start in starts]
        nodes = [sha(*nodes[start : start + 16]) for start in starts]
    return nodes[0], proofs


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r))) for s in sources]
    folded = [fold([leaf_of(r) for r in tree]) for tree in trees]
    root, above = fold([subroot for subroot, _ in folded])
    return sorted(
        (str(r[0]), leaf_of(r), subroot, root, sha(*proof, *rest))
        for tree, (subroot, proofs), rest in zip(trees, folded, above)
        for r, proof in zip(tree, proofs)
    )


def documents(counts, seed=5):
    """Invented documents; counts says how many each source has."""
    rng, rows = random.Random(seed), []
    for source, count in counts.items():
        rows += [(rng.randrange(10**9), source, rng.choice(["en", None]), len(rows), rng.choice(["Elm", "\u00c4sh \u6728", "", None]), "x") for _ in range(count)]
    return rows


@pytest.mark.parametrize("counts", [{"web": 700, None: 17, "": 1, "\u00e9": 16, "z": 33, **{f"s{i}": 2 for i in range(15)}}, {"only": 40}, {None: 1}])
def test_proofs_match_a_plain_computation(spark, folder, counts):
    rows = documents(counts)
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    write_manifest(table, folder)
    got = proof_digests(verify_documents(table, folder)).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof_sha256) for r in got) == expected(rows)
    assert all(r.verified and r.folded_root == r.root for r in got)


def test_changed_and_unknown_documents_are_not_verified(spark, folder):
    rows = documents({"web": 40, "news": 3}) + [(None, "web", None, None, None, None), (7, "web", "en", 1, "Twice", "x"), (7, "web", "en", 1, "Twice", "x")]
    write_manifest(spark.createDataFrame(rows, SCHEMA), folder)
    changed = [(*r[:4], "changed", r[5]) if i % 4 == 0 else r for i, r in enumerate(rows)] + [(-1, "web", None, 0, "", "x")]
    got = verify_documents(spark.createDataFrame(changed, SCHEMA), folder).collect()
    assert len(got) == len(changed)
    intact = sorted(str(r[0]) for i, r in enumerate(rows) if i % 4)
    assert sorted(str(r.doc_id) for r in got if r.verified) == intact
    assert [(r.leaf, r.folded_root, r.siblings) for r in got if r.doc_id == -1] == [(None, None, None)]


def test_empty_tables(spark, folder):
    empty = spark.createDataFrame([], SCHEMA)
    write_manifest(empty, folder)
    assert verify_documents(empty, folder).count() == 0
    assert not verify_documents(spark.createDataFrame(documents({"web": 1}), SCHEMA), folder).first().verified
