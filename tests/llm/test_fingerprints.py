"""Fingerprints and their links, against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from layerline.llm import fingerprint_links
from layerline.llm.fingerprint_links import fingerprint, fingerprint_links as links_of, link_fingerprints, share_thresholds


def _simhash(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    size = min(4, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[n:n + size]), seed=42) for n in range(len(words) - size + 1)]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _components(values, radius=4):
    """The smallest place that each place is connected to."""
    first = list(range(len(values)))
    changed = True
    near = [(a, b) for a in first for b in range(a) if (values[a] ^ values[b]).bit_count() <= radius]
    while changed:
        changed = False
        for a, b in near:
            if first[a] != first[b]:
                first[a] = first[b] = min(first[a], first[b])
                changed = True
    return first


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random ones, chains of near copies, and odd rows."""
    random.seed(11)
    words = [f"w{n}" for n in range(500)]
    rows = [" ".join(random.choices(words, k=random.randint(1, 60))) for _ in range(100)]
    for base in range(3):
        copy = random.choices(words, k=150)
        for _ in range(60):
            copy[random.randrange(len(copy))] = random.choice(words)
            rows.append(" ".join(copy))
    return [*rows, None, "", " \n\t", "one", "One", "one two three", "É é x", rows[0], rows[0], rows[130].upper()]


def test_fingerprints_equal_a_plain_majority_vote(texts, monkeypatch):
    expected = [_simhash(text) for text in texts]
    assert [fingerprint(text) for text in texts] == expected
    monkeypatch.setattr(fingerprint_links, "PIECE_BYTES", 7)  # very long texts are read in pieces
    assert [fingerprint(text) for text in texts] == expected


@pytest.mark.parametrize("block_rows", [4096, 5])
def test_components_equal_brute_force(spark, texts, monkeypatch, block_rows):
    monkeypatch.setattr(fingerprint_links, "BLOCK_ROWS", block_rows)
    ids = [7 * n % len(texts) for n in range(len(texts))]
    docs = spark.createDataFrame([(*row, 0, "x") for row in zip(ids, texts)],
                                 "doc_id long, text string, component_id int, value string")
    ordered = [text for _, text in sorted(zip(ids, texts))]
    values = [_simhash(text) for text in ordered]
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in link_fingerprints(docs).collect()}
    assert got == {n: (f"{value:016x}", first) for n, (value, first) in enumerate(zip(values, _components(values)))}


@pytest.mark.parametrize("partitions", [(2,), (3,), (4,), (5,)])
def test_any_partitions_find_all_links(spark, monkeypatch, partitions):
    """Close values made up for the test: two dense clusters, a chain and random ones."""
    random.seed(12)
    values = {random.getrandbits(64) for _ in range(100)}
    for _ in range(2):
        centre = random.getrandbits(64)
        values |= {centre ^ sum(1 << bit for bit in random.sample(range(64), random.randint(0, 5))) for _ in range(100)}
    chained = random.getrandbits(64)
    for _ in range(30):
        chained ^= sum(1 << bit for bit in random.sample(range(64), 4))
        values.add(chained)
    values = sorted(values | {0, (1 << 64) - 1, 1 << 63})
    choose = fingerprint_links.choose_partitions
    monkeypatch.setattr(fingerprint_links, "choose_partitions", lambda rows, radius: choose(rows, radius, partitions))
    frame = spark.createDataFrame([(int(v),) for v in np.array(values, dtype=np.uint64).view(np.int64)], "value long")
    place = {value: n for n, value in enumerate(values)}
    first = list(range(len(values)))
    edges = [tuple(place[v % (1 << 64)] for v in row) for row in links_of(frame).collect()]
    assert all((values[a] ^ values[b]).bit_count() <= 4 for a, b in edges)
    for _ in values:
        for a, b in edges:
            first[a] = first[b] = min(first[a], first[b])
    assert first == _components(values)


def test_thresholds_are_the_cheapest_that_add_up():
    costs = [[0, 5, 9, 30, 60, 90], [0, 1, 2, 50, 90, 99], [0, 8, 16, 20, 25, 70]]
    every = [(costs[0][a] + costs[1][b] + costs[2][5 - a - b], [a - 1, b - 1, 4 - a - b]) for a in range(6) for b in range(6 - a)]
    assert share_thresholds(costs) == min(every)


def test_rows_without_ids_and_empty_tables(spark):
    schema = "doc_id long, text string"
    assert link_fingerprints(spark.createDataFrame([], schema)).count() == 0
    rows = link_fingerprints(spark.createDataFrame([(None, "a b"), (None, "c d"), (5, "a b"), (5, "a b"), (3, None)], schema)).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in rows) == [(0, 0), (0, 5), (3, 3), (5, 5), (5, 5)]
