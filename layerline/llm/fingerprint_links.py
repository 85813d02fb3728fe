"""Near-duplicates by SimHash fingerprints, found with the general pigeonhole principle.

A text's fingerprint has 64 bits, each the majority vote of the hashes of its word
shingles. Fingerprints that differ in few bits are linked. To find all links without
comparing everything, the bits are cut into partitions, each with a threshold of its
own. If the thresholds, each plus one, add up to the radius plus one, then two
linked fingerprints stay within the threshold of at least one partition: were they
beyond all of them, they would differ in more bits than the radius allows.

Which partitions and thresholds are cheapest depends on the fingerprints. Correlated
bits go into the same partition, where they do the least harm. From the histograms of
all fingerprints follows how many candidates each threshold would bring, and dynamic
programming shares out the thresholds. They change the work, never the result.

Every distinct fingerprint is filed in its partition's bucket and probes the buckets
nearby. Candidates are verified on all bits. A bucket returns a spanning forest of
its links, not the links, so a cluster of near copies gives as many rows as it has
members. Large buckets are dealt into blocks that meet two by two.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.functions import pandas_udf

from layerline.operators.components import connected_components
from layerline.sources.landing import read_table
from layerline.sources.staging import staged

BITS = 64
RADIUS = 4
SHINGLE_WORDS = 4
HASH_SEED = 42

# Numbers of partitions that are weighed against each other.
PARTITION_COUNTS = (2, 3, 4, 5)
# Verifying this many candidates takes about as long as shuffling one row.
CANDIDATES_PER_ROW = 500
# Bits to a histogram of fingerprint values.
HISTOGRAM_BITS = 8
# Fingerprints of one bucket that meet in a task are at most twice this many.
BLOCK_ROWS = 4096

# A text longer than this is hashed piece by piece.
PIECE_BYTES = 1 << 22
SPACE = re.compile(rb"[\x20\x09-\x0D]")
# A-Z count as a-z; all other bytes stay.
LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))


def _runs(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in runs that share their outer words, so that each shingle lies in one run."""
    start, words, runs = 0, [], 0
    while start < len(text):
        cut = SPACE.search(text, start + PIECE_BYTES) if len(text) - start > PIECE_BYTES else None
        end = cut.start() if cut else len(text)
        words += text[start:end].split()
        start = end
        if len(words) >= SHINGLE_WORDS:
            yield words
            words, runs = words[1 - SHINGLE_WORDS:], runs + 1
    if words and not runs:
        yield words


def fingerprint(text: str | None) -> int:
    """The SimHash of a text's shingles, repeats included; a short text is one shingle, one without words gives 0."""
    ones, votes = np.zeros(BITS, dtype=np.int64), 0
    for words in _runs((text or "").encode().translate(LOWER)):
        size = min(SHINGLE_WORDS, len(words))
        shingles = map(b" ".join, zip(*(words[place:] for place in range(size))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(words) - size + 1)
        ones += _bits(hashes).sum(axis=0, dtype=np.int64)
        votes += len(hashes)
    return int(np.packbits(2 * ones > votes, bitorder="little").view(np.uint64)[0])


def _bits(values: np.ndarray) -> np.ndarray:
    """One row of 64 zeros and ones for each value, lowest bit first."""
    return np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


@pandas_udf(T.LongType())
def _fingerprints(texts: pd.Series) -> pd.Series:
    return pd.Series(np.array([fingerprint(text) for text in texts], dtype=np.uint64).view(np.int64))


# ---------------------------------------------------------------------------
# Choosing partitions and thresholds
# ---------------------------------------------------------------------------


def _totals(values: DataFrame, count) -> dict[int, int]:
    """Sums over all fingerprints of what ``count`` gives for an array of them, by place in its result.

    The result's size doesn't depend on the number of fingerprints.
    """
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            total = total + count(batch["value"].to_numpy().view(np.uint64))
        if not isinstance(total, int):
            places = np.flatnonzero(total)
            yield pd.DataFrame({"place": places, "number": total[places]})

    counted = values.select("value").mapInPandas(partial, "place long, number long")
    return {r["place"]: r["number"] for r in counted.groupBy("place").agg(F.sum("number").alias("number")).collect()}


def _common_ones(values: np.ndarray) -> np.ndarray:
    """How often each two bits are both set."""
    total = np.zeros((BITS, BITS))
    for start in range(0, len(values), 1 << 16):
        bits = _bits(values[start:start + (1 << 16)]).astype(np.float32)
        total += bits.T @ bits
    return total.astype(np.int64).ravel()


def group_bits(correlation: np.ndarray, partitions: int) -> list[list[int]]:
    """The bits in partitions of about equal width, each gathered around its most correlated pair."""
    left, groups = set(range(len(correlation))), []
    strength = np.abs(correlation)
    for number in range(partitions):
        width = len(left) // (partitions - number)
        group = [max(left, key=lambda bit: (max((strength[bit, other] for other in left if other != bit), default=0), -bit))]
        left.remove(group[0])
        while len(group) < width:
            group.append(max(left, key=lambda bit: (strength[bit, group].mean(), -bit)))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def _slices(group: list[int]) -> list[list[int]]:
    return [group[start:start + HISTOGRAM_BITS] for start in range(0, len(group), HISTOGRAM_BITS)]


def _value_counter(slices: list[list[int]]):
    """Counts the values of several small sets of bits."""
    def count(values: np.ndarray) -> np.ndarray:
        total = np.zeros((len(slices), 1 << HISTOGRAM_BITS), dtype=np.int64)
        for row, bits in zip(total, slices):
            packed = sum((values >> np.uint64(bit) & np.uint64(1)) << np.uint64(place) for place, bit in enumerate(bits))
            row += np.bincount(packed.astype(np.int64), minlength=len(row))
        return total.ravel()

    return count


def distance_shares(histograms: np.ndarray) -> np.ndarray:
    """The estimated shares of pairs that differ in 0, 1, 2 ... of a partition's bits.

    Each histogram gives the exact shares for its own few bits. Different
    histograms of a partition are taken as independent.
    """
    values = np.arange(histograms.shape[1])
    apart = np.bitwise_count(values[:, None] ^ values)
    shares = np.ones(1)
    for histogram in histograms:
        own = histogram / max(1, histogram.sum())
        shares = np.convolve(shares, np.bincount(apart.ravel(), weights=np.outer(own, own).ravel()))
    return shares


def share_thresholds(costs: list[list[float]], radius: int = RADIUS) -> tuple[float, list[int]]:
    """The least total cost and a threshold for each partition, -1 for one that isn't used.

    ``costs[i][t + 1]`` is the cost of threshold ``t`` in partition ``i``. The
    thresholds, each plus one, add up to ``radius + 1``.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for own in costs:
        reached: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, thresholds) in best.items():
            for more in range(radius + 2 - used):
                candidate = (cost + own[more], [*thresholds, more - 1])
                reached[used + more] = min(reached.get(used + more, candidate), candidate)
        best = reached
    return best[radius + 1]


def _flips(group: list[int], threshold: int) -> list[int]:
    return [sum(1 << bit for bit in bits) for size in range(threshold + 1) for bits in combinations(group, size)]


def choose_partitions(values: DataFrame, radius: int = RADIUS,
                      partition_counts: tuple[int, ...] = PARTITION_COUNTS) -> list[tuple[list[int], int]]:
    """The cheapest partitions, as bits and threshold, for the distinct fingerprints ``values``.

    The driver gets sums over all fingerprints: one number for each two bits, and
    a histogram for every eight bits of each partition under consideration.
    """
    rows = values.count()
    common = np.zeros(BITS * BITS)
    for place, number in _totals(values, _common_ones).items():
        common[place] = number
    common = common.reshape(BITS, BITS) / max(1, rows)
    ones = common.diagonal()
    spread = np.sqrt(np.maximum(ones * (1 - ones), 1e-12))
    correlation = (common - np.outer(ones, ones)) / np.outer(spread, spread)
    plans = [group_bits(correlation, count) for count in partition_counts]
    slices = [own for groups in plans for group in groups for own in _slices(group)]
    histograms = np.zeros(len(slices) << HISTOGRAM_BITS)
    for place, number in _totals(values, _value_counter(slices)).items():
        histograms[place] = number
    counted = iter(histograms.reshape(len(slices), -1))
    found = []
    for groups in plans:
        costs = []
        for group in groups:
            shares = distance_shares(np.stack([next(counted) for _ in _slices(group)]))
            own, probes = [0.0], 0.0
            for threshold in range(radius + 1):
                # Of two values, only the smaller one probes the other's bucket.
                probes += len(list(combinations(group, threshold))) / (2 if threshold else 1)
                own.append(rows * probes * CANDIDATES_PER_ROW + shares[:threshold + 1].sum() * rows * rows / 2)
            costs.append(own)
        cost, thresholds = share_thresholds(costs, radius)
        found.append((cost, [(group, threshold) for group, threshold in zip(groups, thresholds) if threshold >= 0]))
    return min(found)[1]


# ---------------------------------------------------------------------------
# Probing and verifying
# ---------------------------------------------------------------------------


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _probes(partitions: list[tuple[list[int], int]]):
    """SQL text of the buckets of a ``value``: its own in each partition, and those nearby that have larger values."""
    buckets = []
    for number, (group, threshold) in enumerate(partitions):
        mask = _signed(sum(1 << bit for bit in group))
        flips = ", ".join(f"{_signed(flip)}L" if flip != 1 << 63 else "(-9223372036854775807L - 1L)" for flip in _flips(group, threshold))
        own = f"(value & {mask}L)"
        buckets.append(f"transform(filter(array({flips}), f -> f = 0 OR ({own} ^ f) > {own}), "
                       f"f -> struct({number} AS partition, {own} ^ f AS bucket, f = 0 AS filed))")
    return F.explode(F.expr(f"concat({', '.join(buckets)})"))


def _forest(filed: np.ndarray, probing: np.ndarray, radius: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that connect what a large bucket's links connect; each value found drops out, so close values cost little."""
    one, two = [], []
    while len(filed):
        reached, filed = [(filed[0], True)], filed[1:]
        while reached:
            value, is_filed = reached.pop()
            near = np.bitwise_count(filed ^ value) <= radius
            found = [filed[near]]
            filed = filed[~near] if len(found[0]) else filed
            reached += [(other, True) for other in found[0]]
            if is_filed and len(probing):
                near = np.bitwise_count(probing ^ value) <= radius
                found.append(probing[near])
                probing = probing[~near] if len(found[1]) else probing
                reached += [(other, False) for other in found[1]]
            for others in found:
                one.append(np.full(len(others), value))
                two.append(others)
    return one, two


def _linker(radius: int, small: int = 32):
    key = ["partition", "bucket", "one", "two"]

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        """Links of whole buckets; ``rows`` are sorted by bucket."""
        values, filed = rows["value"].to_numpy().view(np.uint64), rows["filed"].to_numpy()
        keys = rows[key].to_numpy()
        changes = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        starts = np.concatenate([[0], changes, [len(rows)]])
        sizes = np.diff(starts)
        bucket = np.repeat(np.arange(len(sizes)), sizes)
        few = np.flatnonzero((sizes <= small)[bucket])
        own, bucket = values[few], bucket[few]
        one, two = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        for step in range(1, min(small, int(sizes.max(initial=0)))):
            near = (bucket[step:] == bucket[:-step]) & (np.bitwise_count(own[step:] ^ own[:-step]) <= radius)
            one.append(own[:-step][near])
            two.append(own[step:][near])
        for start, end in zip(starts[:-1][sizes > small], starts[1:][sizes > small]):
            found = _forest(values[start:end][filed[start:end]], values[start:end][~filed[start:end]], radius)
            one += found[0]
            two += found[1]
        return pd.DataFrame({"src": np.concatenate(one).view(np.int64), "dst": np.concatenate(two).view(np.int64)})

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by bucket; a bucket may run on into the next batch."""
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = (batch[key] == batch[key].iloc[-1]).all(axis=1).to_numpy().argmax()
            if last:
                yield links(batch.iloc[:last])
            rest = batch.iloc[last:]
        if rest is not None:
            yield links(rest)

    return link


def fingerprint_links(values: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``src``, ``dst`` among the distinct fingerprints ``value`` that connect all within ``radius`` bits."""
    probes = values.select("value", _probes(choose_partitions(values, radius)).alias("at")).select("value", "at.*")
    # A bucket needs a filed fingerprint and another one.
    buckets = staged(probes.groupBy("partition", "bucket").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("filed").alias("files")).where("files > 0 AND rows > 1").select(
        "partition", "bucket", F.ceil(F.col("rows") / BLOCK_ROWS).alias("parts")), "buckets")
    # Every part of a bucket meets every other and itself, each two in a group of their own.
    part, other = F.pmod(F.xxhash64("value"), "parts"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    met = probes.join(buckets, ["partition", "bucket"]).select("*", part.alias("part"), other.alias("other")).select(
        "partition", "bucket", "value", "filed", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"))
    key = ["partition", "bucket", "one", "two"]
    return met.repartition(*key).sortWithinPartitions(*key).mapInPandas(_linker(radius), "src long, dst long")


def link_fingerprints(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` (hex) and ``component_id``.

    ``component_id`` is the smallest id among all rows whose fingerprints are
    linked directly or through others, the row's own included. Null and empty
    texts have fingerprint 0 and are linked like any other. A row without an id
    links others, but is no one's smallest id; a component of such rows alone has
    a null ``component_id``. Repeated rows stay. No rows give no rows.
    """
    marked = staged(docs.select(F.col("doc_id").cast("long").alias("doc_id"), _fingerprints("text").alias("value")), "fingerprints")
    values = staged(marked.groupBy("value").agg(F.min("doc_id").alias("doc_id")), "values")
    components = connected_components(fingerprint_links(values, radius)).withColumnRenamed("node", "value")
    linked = staged(values.join(components, "value", "left").select(
        "value", "doc_id", F.coalesce("component", "value").alias("component")), "linked")
    smallest = staged(linked.groupBy("component").agg(F.min("doc_id").alias("component_id")), "smallest")
    ids = staged(linked.join(smallest, "component").select("value", "component_id"), "ids")
    return marked.join(ids, "value").select(
        "doc_id", F.lpad(F.lower(F.hex("value")), 16, "0").alias("fingerprint"), "component_id")


def linked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fingerprint of every document and the smallest id that its fingerprint leads to."""
    return link_fingerprints(read_table(spark, sf_dir, "documents"))
