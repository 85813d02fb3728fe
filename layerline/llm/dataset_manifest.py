"""A Merkle manifest of a dataset: one digest for all of it, and a proof for each row.

The rows of each tree are its leaves, in order of their keys. Every eight consecutive
nodes become the digest of their digests, until one is left, the tree's subroot. The
subroots of all trees become the root in the same way. Whoever holds the root can tell
from a row and its proof whether the row is the one that went in.

A parent keeps the state of its hash before each child. To see what root another child
would give, hashing resumes from the state before it and takes in only the new digest
and the siblings to the right.

Trees grow in blocks of leaves that one task holds whole: a block gives one node, and
those nodes are the leaves of the next round. Proofs come back down the same way. So
neither a large tree nor its upper levels ever have to fit into one task.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerline.operators.joins import broadcast_if_small
from layerline.sources.landing import read_table
from layerline.sources.staging import staged

CHILDREN = 8
# Levels that one task builds over a block of CHILDREN ** BLOCK_LEVELS nodes.
BLOCK_LEVELS = 3

NODES = "tree string, position long, total long, digest string"
# What stands before and after the node on each level on the way to the root, in turn.
PROOF = T.StructField("proof", T.ArrayType(T.StringType()))


def row_digest(*columns: Column | str) -> Column:
    """The SHA-256 of a row's values in hex; sizes before the values keep neighbours apart, and nulls from texts."""
    def framed(column: Column) -> Column:
        text = column.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[framed(F.col(c) if isinstance(c, str) else c) for c in columns]), 256)


class Parent:
    """A node with the hash states from which its digest can be had for any other child."""

    def __init__(self, children: list[str]) -> None:
        self.children = children
        self.states = []
        state = hashlib.sha256()
        for child in children:
            self.states.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()

    def siblings(self, slot: int) -> tuple[str, str]:
        """The digests before and after a child."""
        return "".join(self.children[:slot]), "".join(self.children[slot + 1:])

    def replaced(self, slot: int, child: str) -> str:
        """The digest if another child stood at ``slot``."""
        return _resumed(self.states[slot], child, self.siblings(slot)[1])


def _resumed(state, child: str, after: str) -> str:
    state = state.copy()
    state.update(child.encode())
    state.update(after.encode())
    return state.hexdigest()


def _levels(total: int, most: int) -> int:
    """Levels that a block has in a tree of ``total`` nodes: all there are, or as many as one task builds."""
    levels = 0
    while total > 1 and levels < most:
        total = -(-total // CHILDREN)
        levels += 1
    return levels


def grow(digests: list[str], levels: int) -> list[list[Parent]]:
    """The parents over consecutive nodes, level by level."""
    grown = []
    for _ in range(levels):
        grown.append([Parent(digests[start:start + CHILDREN]) for start in range(0, len(digests), CHILDREN)])
        digests = [parent.digest for parent in grown[-1]]
    return grown


def fold(leaf: str, proof: list[str]) -> str:
    """The root that a leaf and its proof lead to."""
    for before, after in zip(proof[::2], proof[1::2]):
        leaf = hashlib.sha256((before + leaf + after).encode()).hexdigest()
    return leaf


# ---------------------------------------------------------------------------
# Blocks of nodes, one in a task at a time
# ---------------------------------------------------------------------------


def _block(levels: int) -> Column:
    return F.floor(F.col("position") / CHILDREN ** levels).alias("block")


def _top(levels: int):
    def top(nodes: pa.Table) -> pa.Table:
        """The node that a block of nodes becomes."""
        nodes = nodes.sort_by("position")
        total, place = nodes["total"][0].as_py(), nodes["position"][0].as_py()
        digests = nodes["digest"].to_pylist()
        grown = grow(digests, _levels(total, levels))
        size = CHILDREN ** levels
        return pa.table({"tree": nodes["tree"][:1], "position": [place // size], "total": [-(-total // size)],
                         "digest": [grown[-1][0].digest if grown else digests[0]]})

    return top


def _climbed(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes round by round, until each tree has one left."""
    rounds = [leaves]
    while len(rounds) == 1 or rounds[-1].where("total > 1").limit(1).count():
        nodes = rounds[-1].select("tree", "position", "total", "digest")
        rounds.append(staged(nodes.groupBy("tree", _block(levels)).applyInArrow(_top(levels), NODES), "nodes"))
    return rounds


def _proofs(levels: int):
    size = CHILDREN ** levels

    def proofs(nodes: pa.Table, above: pa.Table) -> pa.Table:
        """The proofs of a block's nodes, and the root that each row's claimed digest leads to."""
        nodes = nodes.sort_by("position")
        grown = grow(nodes["digest"].to_pylist(), _levels(nodes["total"][0].as_py(), levels))
        shared = above["proof"][0].as_py()
        # All rows share the way up from the block, and so the states before it.
        states = [hashlib.sha256(before.encode()) for before in shared[::2]]
        found, folded = [], []
        for position, digest in zip(nodes["position"].to_pylist(), nodes["claimed"].to_pylist()):
            place, proof = position % size, []
            for parents in grown:
                place, slot = divmod(place, CHILDREN)
                proof += parents[place].siblings(slot)
                digest = digest and parents[place].replaced(slot, digest)
            for state, after in zip(states, shared[1::2]):
                digest = digest and _resumed(state, digest, after)
            found.append(proof + shared)
            folded.append(digest)
        nodes = nodes.drop_columns(["total", "digest", "claimed", "block"])
        for name in ("subroot", "root"):
            nodes = nodes.append_column(name, pa.array([above[name][0].as_py()] * len(nodes), pa.string()))
        return nodes.append_column("proof", pa.array(found, pa.list_(pa.string()))).append_column(
            "folded_root", pa.array(folded, pa.string()))

    return proofs


def _with_proofs(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """``nodes`` with what leads from each to the root; ``above`` has that for the node of each block."""
    kept = [field for field in nodes.schema if field.name not in ("total", "digest", "claimed")]
    more = [T.StructField(name, T.StringType()) for name in ("subroot", "root")]
    schema = T.StructType([*kept, *more, PROOF, T.StructField("folded_root", T.StringType())])
    below = nodes.withColumn("block", _block(levels))
    return below.groupBy("tree", "block").cogroup(above.groupBy("tree", "position")).applyInArrow(_proofs(levels), schema)


def _descended(rounds: list[DataFrame], tops: DataFrame, levels: int) -> DataFrame:
    """Proofs for the first round's nodes; ``tops`` has those of the last round's."""
    for nodes in reversed(rounds[1:-1]):
        tops = staged(_with_proofs(nodes.withColumn("claimed", F.lit(None).cast("string")), tops, levels), "proofs")
    return _with_proofs(rounds[0], tops, levels)


# ---------------------------------------------------------------------------
# The manifest
# ---------------------------------------------------------------------------


def number_rows(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``position`` in their ``tree``, from 0, and the tree's ``total``; written once.

    Rows are sorted in ranges, and counting the ranges gives each its first
    position, so that no task has to hold or sort a whole tree.
    """
    sort = ["tree", *order]
    placed = staged(rows.repartitionByRange(*sort).sortWithinPartitions(*sort).withColumn(
        "place", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("place", 33).alias("part")  # the bits above count partitions
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy(part, "tree").agg(F.count(F.lit(1)).alias("rows"), F.min("place").alias("first")).select(
        F.col("part").alias("range_part"), F.col("tree").alias("range_tree"),
        (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(tree).alias("total"))
    # A row for each partition and tree.
    ranges = broadcast_if_small(staged(ranges, "ranges"))
    return placed.join(ranges, (part == F.col("range_part")) & F.col("tree").eqNullSafe(F.col("range_tree"))).select(
        *rows.columns, (F.col("place") + F.col("shift")).alias("position"), "total")


def prove_rows(rows: DataFrame, levels: int = BLOCK_LEVELS) -> DataFrame:
    """The manifest of ``rows``: ``key``, ``leaf``, ``subroot``, ``root``, ``proof`` and ``folded_root``.

    ``rows`` has a ``tree`` (string), a ``key`` that orders the tree, a ``leaf``
    digest and a ``claimed`` one. Equal keys are in the order of their leaves, null
    ones first; a null tree is a tree too, before all others. ``proof`` holds the
    siblings before and after the node on each level, in turn. ``folded_root`` is
    the root with the row's claimed digest in place of its leaf: it is ``root``
    exactly if the two are equal. A null claim gives a null root. No rows give no
    rows. ``levels`` is how many of them one task builds at a time.
    """
    leaves = number_rows(rows.select("tree", "key", "leaf", "claimed"), "key", "leaf").withColumn("digest", F.col("leaf"))
    rounds = _climbed(leaves, levels)
    # The subroots are the leaves of one more tree.
    subroots = rounds[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest", F.col("digest").alias("claimed"))
    upper = _climbed(staged(number_rows(subroots, "name"), "subroots"), levels)
    root = upper[-1].select("tree", "position", F.lit("").alias("subroot"), F.col("digest").alias("root"),
                            F.array().cast("array<string>").alias("proof"))
    proven = _descended(upper, root, levels).select(F.col("name").alias("proven"), "root", "proof")
    tops = staged(rounds[-1].join(proven, F.col("tree").eqNullSafe(F.col("proven"))).select(
        "tree", "position", F.col("digest").alias("subroot"), "root", "proof"), "tops")
    return _descended(rounds, tops, levels).select("key", "leaf", "subroot", "root", "proof", "folded_root")


def document_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The manifest of all documents, a tree for each language, tried with a third of the texts in lower case."""
    docs = read_table(spark, sf_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    leaf = row_digest(*fields, "text")
    rows = docs.select(F.col("lang").alias("tree"), F.col("doc_id").alias("key"), leaf.alias("leaf"),
                       F.when(changed, row_digest(*fields, lower)).otherwise(leaf).alias("claimed"))
    return prove_rows(rows).select(
        F.col("key").alias("doc_id"), "leaf", "subroot", "root", F.sha2(F.array_join("proof", ""), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
