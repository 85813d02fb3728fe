"""The dataset manifest against one that is built in a plain loop."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest

from layerline.llm import dataset_manifest
from layerline.llm.dataset_manifest import CHILDREN, Parent, document_proofs, fold, prove_rows, row_digest

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, source string, lang string, n_chars int, text string"


def _hash(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row)


def _tree(digests, proofs):
    """The top of a tree, each leaf's siblings added to ``proofs``."""
    groups = [[n] for n in range(len(digests))]
    while len(digests) > 1:
        runs = [range(start, min(start + CHILDREN, len(digests))) for start in range(0, len(digests), CHILDREN)]
        for run in runs:
            for node in run:
                for leaf in groups[node]:
                    proofs[leaf] += ["".join(digests[run.start:node]), "".join(digests[node + 1:run.stop])]
        digests, groups = [_hash(digests[n] for n in run) for run in runs], [sum((groups[n] for n in run), []) for run in runs]
    return digests[0]


def _manifest(rows):
    """Rows of doc_id, leaf, subroot, root, proof digest, folded root and verdict."""
    langs = sorted({row[2] for row in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    parts, subroots = [], []
    for lang in langs:
        own = sorted((row for row in rows if row[2] == lang), key=lambda row: (row[0] is not None, row[0] or 0, _leaf(row)))
        proofs = [[] for _ in own]
        subroots.append(_tree([_leaf(row) for row in own], proofs))
        parts.append((own, proofs))
    above = [[] for _ in langs]
    root, out = _tree(subroots, above), []
    for (own, proofs), subroot, more in zip(parts, subroots, above):
        for row, proof in zip(own, proofs):
            tampered = row
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0 and row[4] is not None:
                tampered = (*row[:4], "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in row[4]))
            folded = fold(_leaf(tampered), proof + more)
            out.append((row[0], _leaf(row), subroot, root, _hash(proof + more), folded, folded == root))
    return out


def _rows(sizes):
    """Documents made up for the test."""
    random.seed(13)
    texts = [None, "", "plain", "With Capitals", "É Ü", "x" * 5000]
    rows = [(n, random.choice(["web", None, "9:x"]), lang, random.choice([None, 5]), random.choice(texts))
            for n, lang in enumerate(lang for lang, size in sizes.items() for _ in range(size))]
    random.shuffle(rows)
    return rows


def _key(row):
    return tuple(str(value) for value in row)


@pytest.mark.parametrize("levels, sizes", [
    (3, {"en": 700, None: 9, "": 1, "é": 8, "zz": 64}),
    (1, {"en": 530, "de": 65, "fr": 1, None: 8, **{f"l{n}": 1 for n in range(9)}}),
    (3, {"en": 1}),
    (1, {"en": 1, "de": 1}),
])
def test_the_manifest_equals_a_plain_one(spark, tmp_path, monkeypatch, levels, sizes):
    monkeypatch.setattr(dataset_manifest.prove_rows, "__defaults__", (levels,))
    rows = _rows(sizes)
    spark.createDataFrame([(*row, 1) for row in rows], f"{SCHEMA}, root int").write.parquet(str(tmp_path / "documents.parquet"))
    got = document_proofs(spark, str(tmp_path)).collect()
    assert sorted(map(_key, got)) == sorted(map(_key, _manifest(rows)))


def test_repeated_ids_and_rows_without_one(spark, tmp_path):
    rows = [(1, "a", "en", 1, "X"), (1, "a", "en", 1, "X"), (1, "b", "en", 1, "Y"), (None, "a", "en", 1, "X"), (None, None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(map(_key, document_proofs(spark, str(tmp_path)).collect())) == sorted(map(_key, _manifest(rows)))


def test_an_empty_table_has_no_manifest(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert document_proofs(spark, str(tmp_path)).count() == 0


def test_proofs_lead_to_the_root(spark):
    rows = spark.createDataFrame([(n, f"t{n % 3}", f"text {n}") for n in range(100)], "key long, tree string, text string")
    leaf = row_digest("key", "text")
    for row in prove_rows(rows.select("key", "tree", leaf.alias("leaf"), leaf.alias("claimed"))).collect():
        assert fold(row["leaf"], row["proof"]) == row["root"] == row["folded_root"]


def test_hashing_resumes_before_any_child():
    children = [_hash([str(n)]) for n in range(5)]
    parent = Parent(children)
    assert parent.digest == _hash(children)
    for slot in range(5):
        assert parent.replaced(slot, "other") == _hash([*children[:slot], "other", *children[slot + 1:]])
