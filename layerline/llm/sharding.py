"""Placing documents into shards by a hierarchical weighted hash tree.

A cluster is a tree of regions, racks and shards. A document descends it: at
each level every child draws an exponential variate from a hash of the document
key and the child's id, divided by the child's weight, and the smallest draw
wins. A child therefore gets documents in proportion to its weight, and when
weights change, documents move only into subtrees that gained weight or out of
subtrees that lost some. A shard that joins as a region of its own changes no
other subtree, so it only takes documents and moves none between old shards.

Placement depends on the key and the tree alone: it needs no shuffle and no
state. Only the slot numbers, which count a shard's documents, need one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerline.sources.landing import read_table

SHARDS = 40
RACK_SHARDS = 5
REGION_RACKS = 2

# Documents numbered by one task; hashing spreads a shard over as many blocks as it needs.
BLOCK_ROWS = 20_000
# Bytes that a document's record takes besides its text.
RECORD_BYTES = 16


@dataclass(frozen=True)
class ShardTree:
    """``weights`` maps (region, rack, shard) to the shard's weight.

    Rack ids and shard ids are unique in the whole tree; weights are positive.
    """

    weights: Mapping[tuple[int, int, int], float]

    def __post_init__(self) -> None:
        if not self.weights or min(self.weights.values()) <= 0:
            raise ValueError("a shard tree needs shards, all of positive weight")
        racks = {rack: region for region, rack, _ in self.weights}
        if any(racks[rack] != region for region, rack, _ in self.weights):
            raise ValueError("a rack belongs to one region")
        if len({shard for _, _, shard in self.weights}) < len(self.weights):
            raise ValueError("a shard belongs to one rack")

    def grown(self, weight: float = 1.0) -> ShardTree:
        """The tree with one more shard, in a rack and region of its own."""
        path = tuple(max(ids) + 1 for ids in zip(*self.weights))
        return ShardTree({**self.weights, path: weight})


def even_tree(shards: int, rack_shards: int = RACK_SHARDS, region_racks: int = REGION_RACKS) -> ShardTree:
    """Shards 0, 1, ... of equal weight, filled into racks and regions in order."""
    return ShardTree({(s // (rack_shards * region_racks), s // rack_shards, s): 1.0 for s in range(shards)})


def _children(weights: Mapping[int, float]) -> str:
    """The children of a node as SQL text; one literal costs less planning than a call for each child."""
    return "array(" + ", ".join(
        f"named_struct('id', {child}, 'weight', {float(weight)}D)" for child, weight in sorted(weights.items())) + ")"


def _children_by_parent(weights: Mapping[int, Mapping[int, float]], parent: str) -> Column:
    pairs = ", ".join(f"{key}, {_children(own)}" for key, own in sorted(weights.items()))
    return F.element_at(F.expr(f"map({pairs})"), F.col(parent))


def _winner(key: Column, level: str, children: Column) -> Column:
    def draw(child: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(level), child["id"]), 11)
        uniform = (bits + 0.5) / float(1 << 53)
        return F.struct((-F.log(uniform) / child["weight"]).alias("draw"), child["id"].alias("id"))

    return F.array_min(F.transform(children, draw))["id"]


def place(docs: DataFrame, tree: ShardTree, key: str = "doc_id", into: str = "shard") -> DataFrame:
    """``docs`` with the shard of each row in column ``into``, replacing one of that name.

    Rows of equal keys share a shard, null keys too.
    """
    regions: dict = defaultdict(float)
    racks: dict = defaultdict(lambda: defaultdict(float))
    shards: dict = defaultdict(dict)
    for (region, rack, shard), weight in tree.weights.items():
        regions[region] += weight
        racks[region][rack] += weight
        shards[rack][shard] = weight
    region = _winner(F.col(key), "region", F.expr(_children(regions)))
    rack = _winner(F.col(key), "rack", _children_by_parent(racks, "__region"))
    shard = _winner(F.col(key), "shard", _children_by_parent(shards, "__rack"))
    return (docs.withColumn("__region", region).withColumn("__rack", rack)
            .withColumn(into, shard).drop("__region", "__rack"))


def with_slots(docs: DataFrame, key: str = "doc_id", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``docs`` with ``slot``: each shard's rows counted from 0 without gaps.

    A shard is numbered in blocks dealt by key hash. Counting the blocks gives
    each its first slot, so that no task has to hold or sort a whole shard.
    Rows of equal keys are numbered in any order.
    """
    blocks = docs.count() // block_rows + 1
    dealt = docs.withColumn("__block", F.pmod(F.xxhash64(F.lit("slot"), key), F.lit(blocks)))
    before = Window.partitionBy("shard").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("shard", "__block").agg(F.count(F.lit(1)).alias("__rows"))
              .select("shard", "__block", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start")))
    within = Window.partitionBy("shard", "__block").orderBy(key)
    return (dealt.join(starts, ["shard", "__block"])
            .withColumn("slot", F.col("__start") + F.row_number().over(within) - 1)
            .drop("__block", "__start"))


def shard_documents(docs: DataFrame, tree: ShardTree, key: str = "doc_id") -> DataFrame:
    """Every row of ``docs`` with its ``shard`` and its ``slot`` there; columns of those names are replaced."""
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    return with_slots(place(docs.select(columns), tree, key), key).select(*columns, "shard", "slot")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of every document among 40, its slot there, and its shard if the cluster had one more."""
    text = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    tree = even_tree(SHARDS)
    return place(shard_documents(docs, tree), tree.grown(), into="grown_shard")
