"""Joining documents that share most of their word n-grams.

Every text becomes the set of its n-grams of words. Two documents are linked if
the Jaccard similarity of their sets reaches a threshold. Candidates come from
MinHash banding: the set's signature is cut into bands, and documents with an
equal band meet in a bucket. The number of bands follows from the recall wanted
for pairs just at the threshold. In a bucket every pair is verified on the full
n-gram sets; a pair that shares several bands counts in the first of them.

Documents with equal sets form a class and take part once. Large buckets are
dealt into blocks, and each pair of blocks is a task's work of bounded size, so
no bucket has to fit into one task. Buckets return counts and the smallest
linked ids, never their pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerline.llm.rows import numbered
from layerline.llm.words import WordGrams
from layerline.operators.components import connected_components
from layerline.sources.landing import read_table
from layerline.sources.staging import staged

SIMILARITY = 0.8
RECALL = 0.998
BAND_HASHES = 5
# Documents of one bucket that meet in a task are at most twice this many.
BLOCK_ROWS = 256

SKETCHES = "doc_id long, high long, low long, bands array<long>"
GRAMS = "doc_id long, copies long, buckets array<struct<band:int,parts:long>>, bands array<long>, grams binary"
FOUND = "doc_id long, links long, root long"


def band_count(similarity: float = SIMILARITY, recall: float = RECALL, hashes: int = BAND_HASHES) -> int:
    """Bands needed so that a pair of this similarity shares one with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** hashes))


def _signature(grams: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The least of the n-grams under each of many hash functions."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(grams), 2048):
        np.minimum(least, (grams[start:start + 2048, None] * factors).min(axis=0), out=least)
    return least


def _sketcher(bands: int, hashes: int):
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        factors = np.random.default_rng(0).integers(0, 1 << 63, bands * hashes, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        of = WordGrams().of
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                grams = of(text)
                if not len(grams):
                    rows.append((doc_id, None, None, None))
                    continue
                least = _signature(grams, factors).reshape(bands, hashes)
                keys = [xxhash.xxh3_64_intdigest(band.tobytes(), seed=n) for n, band in enumerate(least)]
                high, low = np.frombuffer(xxhash.xxh3_128_digest(grams.tobytes()), dtype=np.int64)
                rows.append((doc_id, high, low, np.array(keys, dtype=np.uint64).view(np.int64)))
            sketches = pd.DataFrame(rows, columns=["doc_id", "high", "low", "bands"], dtype=object)
            yield sketches.astype({"doc_id": "int64", "high": "Int64", "low": "Int64"})

    return sketch


def _gram_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    of = WordGrams().of
    for batch in batches:
        # Half of each hash is enough to compare sets, and halves what is shuffled.
        grams = [np.unique((of(text) >> np.uint64(32)).astype(np.uint32)).tobytes() for text in batch["text"]]
        yield batch[["doc_id", "copies", "buckets", "bands"]].assign(grams=grams)


def _shared_grams(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each two sets have in common."""
    values, places, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    member = np.repeat(np.arange(len(sets)), [len(own) for own in sets])
    common = counts > 1
    columns = np.cumsum(common) - 1
    used = common[places]
    member, column = member[used], columns[places[used]]
    order = np.argsort(column, kind="stable")
    member, column = member[order], column[order]
    shared = np.zeros((len(sets), len(sets)))
    width = 4096  # a slice of the n-grams at a time bounds the matrix
    cuts = np.searchsorted(column, np.arange(0, len(values) + width, width))
    for number, (start, end) in enumerate(zip(cuts, cuts[1:])):
        if start < end:
            held = np.zeros((len(sets), column[end - 1] - number * width + 1), dtype=np.float32)
            held[member[start:end], column[start:end] - number * width] = 1
            shared += held @ held.T
    return shared


def _linked(bucket: dict[str, np.ndarray], similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of the linked pairs that this bucket has to count."""
    sets = [np.frombuffer(grams, dtype=np.uint32) for grams in bucket["grams"]]
    sizes = np.array([len(own) for own in sets])
    shared = _shared_grams(sets)
    close = shared >= similarity * (sizes[:, None] + sizes - shared) - 1e-9
    close &= np.tri(len(sets), k=-1, dtype=bool)
    if band := bucket["band"][0]:
        for earlier in np.stack(bucket["bands"])[:, :band].T:
            close &= earlier[:, None] != earlier
    if bucket["one"][0] != bucket["two"][0]:
        close &= bucket["part"][:, None] != bucket["part"]
    return np.nonzero(close)


def _roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each place the first one it is connected to."""
    roots = np.arange(size)
    while True:
        before = roots.copy()
        np.minimum.at(roots, left, before[right])
        np.minimum.at(roots, right, before[left])
        roots = roots[roots]
        if (roots == before).all():
            return roots


def _count_links(bucket: dict[str, np.ndarray], similarity: float) -> tuple[np.ndarray, ...]:
    """Ids with links in this bucket, how many, and an id each is connected to."""
    _, once = np.unique(bucket["doc_id"], return_index=True)
    bucket = {name: values[once] for name, values in bucket.items()}
    left, right = _linked(bucket, similarity)
    ids, copies = bucket["doc_id"], bucket["copies"]
    links = np.zeros(len(ids), dtype=np.int64)
    np.add.at(links, left, copies[right])
    np.add.at(links, right, copies[left])
    found = links > 0
    return ids[found], links[found], ids[_roots(len(ids), left, right)][found]


def _verifier(similarity: float):
    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by bucket; a bucket may run on into the next batch."""
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            keys = batch[["band", "hash", "one", "two"]].to_numpy()
            starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1)]
            yield links_of(batch, starts)
            rest = batch.iloc[starts[-1]:]
        if rest is not None:
            yield links_of(rest, [0, len(rest)])

    def links_of(batch: pd.DataFrame, starts: list[int]) -> pd.DataFrame:
        columns = {name: batch[name].to_numpy() for name in batch.columns}
        found = [_count_links({name: values[start:end] for name, values in columns.items()}, similarity)
                 for start, end in zip(starts, starts[1:]) if end - start > 1]
        ids, links, roots = (np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
        return pd.DataFrame({"doc_id": ids, "links": links, "root": roots})

    return verify


def _bucket_links(docs: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """Links between ``classes``, counted bucket by bucket: ``doc_id``, ``links`` and ``root``."""
    members = classes.select("doc_id", F.posexplode("bands").alias("band", "hash"))
    buckets = staged(members.groupBy("band", "hash").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select(
        "band", "hash", F.ceil(F.col("rows") / BLOCK_ROWS).alias("parts")), "buckets")
    wanted = members.join(buckets, ["band", "hash"]).groupBy("doc_id").agg(
        F.collect_list(F.struct("band", "parts")).alias("buckets"))
    wanted = classes.select("doc_id", "copies", "bands").join(wanted, "doc_id")
    # The documents of shared buckets grow with the corpus, so they are never sent to every executor.
    grams = docs.select("doc_id", "text").join(wanted.hint("merge"), "doc_id").mapInPandas(_gram_sets, GRAMS)
    dealt = grams.select("*", F.explode("buckets").alias("bucket")).select(
        "doc_id", "copies", "bands", "grams", "bucket.band", F.get("bands", F.col("bucket.band")).alias("hash"),
        F.pmod(F.xxhash64("doc_id"), "bucket.parts").alias("part"), F.col("bucket.parts").alias("parts"))
    # Every part of a bucket meets every other and itself, each two in a group of their own.
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).select(
        "doc_id", "copies", "bands", "grams", "band", "hash", "part",
        F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"))
    key = ["band", "hash", "one", "two"]
    return met.repartition(*key).sortWithinPartitions(*key).mapInPandas(_verifier(similarity), FOUND)


def join_similar(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``class_id`` and ``links``.

    ``links`` counts the other documents whose n-grams reach ``similarity``,
    copies included. ``class_id`` is the smallest id among all documents that
    are linked directly or through others, its own where there are none. Texts
    without words, null and empty ones too, have no links. Rows without an id
    take no part and have no class. Ids should be unique: texts that share one
    may share a class. ``drop_similar`` has no such condition.
    """
    known = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    sketches = staged(known.mapInPandas(_sketcher(band_count(similarity, recall), BAND_HASHES), SKETCHES), "sketches")
    classes = staged(sketches.where("high IS NOT NULL").groupBy("high", "low").agg(
        F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"), F.any_value("bands").alias("bands")), "classes")
    found = staged(_bucket_links(known, classes, similarity), "links")
    roots = connected_components(found.select(F.col("doc_id").alias("src"), F.col("root").alias("dst")))
    links = found.groupBy("doc_id").agg(F.sum("links").alias("links"))
    summary = staged(
        classes.join(links, "doc_id", "left").join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
            "high", "low", F.coalesce("component", "doc_id").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")), "summary")
    joined = sketches.select("doc_id", "high", "low").join(summary, ["high", "low"], "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"))
    unknown = docs.where("doc_id IS NULL").select("doc_id", F.lit(None).cast("long").alias("class_id"),
                                                  F.lit(0).cast("long").alias("links"))
    return joined.unionByName(unknown)


def drop_similar(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one row of each class, that with the smallest id; columns as they were.

    Rows are compared one by one: copies without an id or with a shared one go,
    a different text with the same id stays. Rows without words all stay.
    """
    rows = numbered(docs)
    classes = join_similar(rows.select(F.col("row").alias("doc_id"), "doc.text"), similarity)
    linked = classes.where("links > 0").select(F.col("doc_id").alias("row"), "class_id")
    members = staged(linked.join(rows.select("row", "doc.doc_id"), "row"), "members")
    first = members.groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    later = members.join(first.select("first.row"), "row", "left_anti").select("row")
    return rows.join(later, "row", "left_anti").select("doc.*")


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near-duplicates of every document, and how many documents it is linked to."""
    return join_similar(read_table(spark, sf_dir, "documents"))
