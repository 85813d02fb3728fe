"""Exact top-k search by inner product over a bit-sliced index.

Vector components are quantised to integers. For a block of rows the index
keeps a bitmap for each component and binary digit: bit r says whether row r
has that digit set. A query adds the bitmaps that its own digits select with
carry-save adders, which gives the binary digits of all scores of the block,
64 rows to a machine word. The best rows are then picked from the most
significant digit downward: rows with the digit set come before the others, as
long as there are places left. What is still tied after the last digit has
equal scores, and the smaller ids win.

Query batches meet index blocks pairwise, each pair in a task of its own. Blocks
and batches are about equally large and are shuffled once each, not once for every
pair; only each pair's best rows travel on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerline.sources.landing import read_table
from layerline.sources.staging import staged

SCALE = 64
TOP = 20
QUERY_STEP = 20
BLOCK_ROWS = 32_768
BATCH_QUERIES = 4_096

INDEX = "block long, ids array<long>, lowest array<long>, digits int, slices binary"
MATCHES = "query_id long, vec_id long, score long"


def quantise(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``vector``, the floor of each component times ``scale``; faulty vectors are left out."""
    faulty = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL").where(~faulty).select(
        "vec_id", whole.alias("vector"))


def _matrix(vectors: pd.Series) -> np.ndarray:
    """One row per vector; components that a vector lacks are 0."""
    width = max(map(len, vectors), default=0)
    rows = np.zeros((len(vectors), width), dtype=np.int64)
    for row, vector in zip(rows, vectors):
        row[:len(vector)] = vector
    return rows


def _slice_block(rows: pd.DataFrame) -> pd.DataFrame:
    """The bitmaps of one block, rows in order of their ids."""
    rows = rows.sort_values("vec_id", kind="stable")
    values = _matrix(rows["vector"])
    lowest = values.min(axis=0)
    values -= lowest
    digits = int(values.max(initial=0)).bit_length()
    padded = np.zeros((-(-len(rows) // 64) * 64, values.shape[1]), dtype=np.int64)
    padded[:len(rows)] = values
    slices = [np.packbits((padded >> digit & 1).astype(np.uint8).T, axis=1, bitorder="little") for digit in range(digits)]
    return pd.DataFrame({
        "block": [rows["block"].iloc[0]], "ids": [rows["vec_id"].to_numpy()], "lowest": [lowest], "digits": [digits],
        "slices": [np.stack(slices).tobytes() if slices else b""]})


def build_index(quantised: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per block of about ``block_rows`` vectors, dealt by id hash."""
    blocks = quantised.count() // block_rows + 1
    return quantised.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).groupBy("block").applyInPandas(
        _slice_block, INDEX)


def _add_slices(columns: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Binary digits of the sums; ``columns[i]`` holds stacks of bitmaps that count 2**i each."""
    digits, place = [], 0
    while place < len(columns):
        stack = np.concatenate(columns[place]) if columns[place] else None
        if stack is None:
            digits.append(None)
            place += 1
            continue
        if place + 1 == len(columns) and len(stack) > 1:
            columns.append([])
        while len(stack) > 1:
            third = len(stack) // 3
            if third:
                a, b, c = stack[:third], stack[third:2 * third], stack[2 * third:3 * third]
                odd = a ^ b
                columns[place + 1].append((a & b) | (odd & c))
                odd ^= c
                stack = np.concatenate([odd, stack[3 * third:]]) if len(stack) > 3 * third else odd
            else:
                columns[place + 1].append(stack[:1] & stack[1:])
                stack = stack[:1] ^ stack[1:]
        digits.append(stack[0])
        place += 1
    return digits


def _first_rows(bitmap: np.ndarray, most: int) -> np.ndarray:
    """The places of the first ``most`` bits set."""
    words = np.flatnonzero(bitmap)[:most]
    bits = np.unpackbits(bitmap[words].view(np.uint8).reshape(len(words), 8), axis=1, bitorder="little")
    word, bit = np.nonzero(bits)
    return (words[word] * 64 + bit)[:most]


def _best_rows(digits: list[np.ndarray], open_rows: np.ndarray, top: int) -> np.ndarray:
    """Places of the ``top`` rows of ``open_rows`` with the highest sums; of equal sums the first places."""
    chosen = np.zeros_like(open_rows)
    left = top
    for digit in reversed(digits):
        if digit is None:
            continue
        above = open_rows & digit
        count = int(np.bitwise_count(above).sum())
        if count > left:
            open_rows = above
        else:
            chosen |= above
            left -= count
            open_rows = open_rows & ~digit
            if not left:
                break
    return np.concatenate([_first_rows(chosen, top), _first_rows(open_rows, left)])


class _Block:
    """One index block, laid out for searching."""

    def __init__(self, ids: np.ndarray, lowest: np.ndarray, digits: int, slices: bytes) -> None:
        self.ids, self.lowest, self.digits = ids, lowest, digits
        words = -(-len(ids) // 64)
        self.slices = np.frombuffer(slices, dtype=np.uint64).reshape(digits, len(lowest), words)
        self.every = np.zeros(words * 64, dtype=np.uint8)
        self.every[:len(ids)] = 1
        self.every = np.packbits(self.every, bitorder="little").view(np.uint64)

    def search(self, query_id: int, query: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best rows but the query's own."""
        width = len(self.lowest)
        query = np.pad(query[:width], (0, max(0, width - len(query))))
        size = np.abs(query)
        columns: list[list[np.ndarray]] = [[] for _ in range(self.digits + int(size.max(initial=0)).bit_length())]
        # A negative factor counts the digits that are not set: -v = (full - v) - full.
        flip = np.where(query < 0, np.uint64(0xFFFFFFFFFFFFFFFF), np.uint64(0))[:, None]
        base = int(query @ self.lowest) - int(size[query < 0].sum()) * ((1 << self.digits) - 1)
        for factor_digit in range(int(size.max(initial=0)).bit_length()):
            used = np.flatnonzero(size >> factor_digit & 1)
            for digit in range(self.digits):
                if len(used):
                    columns[factor_digit + digit].append(self.slices[digit, used] ^ flip[used])
        digits = _add_slices(columns)
        open_rows = self.every
        own = slice(*np.searchsorted(self.ids, [query_id, query_id + 1]))
        if own.start < own.stop:
            open_rows = open_rows.copy()
            for row in range(own.start, own.stop):
                open_rows[row // 64] &= ~np.uint64(1 << (row % 64))
        rows = _best_rows(digits, open_rows, top)
        scores = np.full(len(rows), base, dtype=np.int64)
        for place, digit in enumerate(digits):
            if digit is not None:
                scores += (digit[rows // 64] >> (rows % 64).astype(np.uint64) & np.uint64(1)).astype(np.int64) << place
        return self.ids[rows], scores


def _searcher(top: int):
    def search(pairs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in pairs:
            for pair in batch.itertuples(index=False):
                block = _Block(np.asarray(pair.ids), np.asarray(pair.lowest), pair.digits, pair.slices)
                for query in pair.queries:
                    ids, scores = block.search(query["vec_id"], np.asarray(query["vector"]), top)
                    yield pd.DataFrame({"query_id": query["vec_id"], "vec_id": ids, "score": scores})

    return search


def top_matches(index: DataFrame, queries: DataFrame, top: int = TOP, batch_queries: int = BATCH_QUERIES) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``top`` best rows for each query, all if there are fewer.

    ``queries`` has ``vec_id`` and a quantised ``vector``. Index rows with the
    query's id are its own and no match. Equal scores rank by smaller id.
    """
    index = staged(index.withColumn("block", F.col("block").cast("int")), "index")
    blocks = (index.agg(F.max("block")).first()[0] or 0) + 1
    # Few blocks meet smaller batches, so that there is a pair for every core.
    batches = max(queries.count() // batch_queries + 1, -(-index.sparkSession.sparkContext.defaultParallelism // blocks))
    batch = F.pmod(F.xxhash64("vec_id"), F.lit(batches)).cast("int").alias("batch")
    dealt = queries.groupBy(batch).agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries"))
    # A stated set of queries against every index block: each task reads one block and one batch.
    pairs = index.repartitionById(blocks, "block").hint("shuffle_replicate_nl").crossJoin(
        dealt.repartitionById(batches, "batch"))
    found = pairs.mapInPandas(_searcher(top), MATCHES)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best matches among all embeddings for each one whose id is divisible by 20."""
    vectors = staged(quantise(read_table(spark, sf_dir, "embeddings")), "quantised")
    return top_matches(build_index(vectors), vectors.where(F.col("vec_id") % QUERY_STEP == 0))
