"""Removing every byte inside a long string that occurs more than once in the corpus.

A corpus is too large for one suffix array, so the array is cut into groups that
cannot miss a repeat. In every stretch of ``LENGTH`` bytes the ``GRAM`` bytes with
the least hash are its anchor. Equal stretches have equal anchors at the same
place, so the suffixes that start at equal anchors are all that has to be sorted
together, one for about every hundred bytes of text.

Within a group, contexts that are equal on both sides are one entry. The others
form an enhanced suffix array: sorted suffixes and the lengths of their common
prefixes. A stack scan yields its common-prefix intervals, from the deepest up.
The members of an interval agree to the right of the anchor; those that also
agree far enough to the left are a maximal repeat group, with all its
occurrences. All repeats around an anchor contain it, so together they cover one
span per occurrence: as far right as the deepest repeat reaches, and as far left
as the deepest one of the mirrored array does.

Groups with many different contexts are dealt into blocks that meet two by two.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

from layerline.sources.landing import read_table
from layerline.sources.staging import Scratch

LENGTH = 400
GRAM = 128
# Contexts of one anchor that meet in a task are at most twice this many.
BLOCK_ROWS = 8192

PLACE_MASK = (1 << 24) - 1
SEGMENT = 1 << 23

ANCHORS = "doc_id long, text_key long, place int, gram long, high long, low long"
CONTEXTS = "gram long, high long, low long, single boolean, parts long, before binary, after binary"
REACHES = "gram long, high long, low long, before int, after int"
CUT = "n_bytes long, n_removed long, n_spans long, kept binary"


def _gram_hashes(text: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes, a power of two, from each place on."""
    hashes = text.astype(np.uint64) + np.uint64(1)
    length = 1
    while length < size:
        hashes = hashes[:-length] * np.uint64(0x9E3779B97F4A7C15) ^ hashes[length:] * np.uint64(0xC2B2AE3D27D4EB4F)
        hashes ^= hashes >> np.uint64(31)
        length *= 2
    return hashes


def find_anchors(text: bytes, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of all stretches of ``length`` bytes.

    Of equal hashes the first in the stretch counts, so that the choice does not
    depend on what lies around it.
    """
    window = length - gram + 1
    places, values = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    # The low bits hold the place within a segment, which must fit.
    for segment in range(0, len(text) - length + 1, SEGMENT):
        part = np.frombuffer(text, dtype=np.uint8, offset=segment, count=min(len(text) - segment, SEGMENT + length - 1))
        hashes = _gram_hashes(part, gram)
        ranked = hashes & ~np.uint64(PLACE_MASK) | np.arange(len(hashes), dtype=np.uint64)
        padded = np.full(-(-len(hashes) // window) * window, np.iinfo(np.uint64).max, dtype=np.uint64)
        padded[:len(hashes)] = ranked
        blocks = padded.reshape(-1, window)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        count = len(hashes) - window + 1
        least = np.minimum(behind[:count], ahead[window - 1:window - 1 + count])
        own = (least[np.append(True, least[1:] != least[:-1])] & np.uint64(PLACE_MASK)).astype(np.int64)
        places.append(own + segment)
        values.append(hashes[own])
    places, first = np.unique(np.concatenate(places), return_index=True)
    return places, np.concatenate(values)[first]


def _anchor_rows(length: int, gram: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc_id, text_key, text in zip(batch["doc_id"], batch["text_key"], batch["text"]):
                places, hashes = find_anchors(text, length, gram)
                for place, value in zip(places.tolist(), hashes.view(np.int64).tolist()):
                    start = max(0, place - length + gram)
                    context = xxhash.xxh3_128(text[start:place + length], seed=place - start).digest()
                    found.append((doc_id, text_key, place, value, context))
            frame = pd.DataFrame(found, columns=["doc_id", "text_key", "place", "gram", "context"])
            halves = np.frombuffer(b"".join(frame.pop("context")), dtype=np.int64).reshape(-1, 2)
            yield frame.assign(high=halves[:, 0], low=halves[:, 1])

    return rows


def _common(one: bytes, two: bytes) -> int:
    """Length of the common prefix."""
    low, high = 0, min(len(one), len(two))
    if one[:high] == two[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if one[low:middle] == two[low:middle]:
            low = middle
        else:
            high = middle
    return low


def repeat_groups(suffixes: list[bytes], prefixes: list[bytes], length: int) -> Iterator[tuple[int, list[int]]]:
    """Maximal repeat groups of at least ``length`` bytes, those that reach farthest first along each branch.

    Yields how far the members agree in ``suffixes``, and all of them.
    ``prefixes`` are the bytes before the suffixes, read backwards.
    """
    order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    depths = [_common(suffixes[one], suffixes[two]) for one, two in zip(order, order[1:])]
    open_intervals: list[tuple[int, int]] = []
    for end, depth in enumerate([*depths, -1], start=1):
        start = end - 1
        while open_intervals and open_intervals[-1][0] > depth:
            agreed, start = open_intervals.pop()
            # Members whose earlier bytes differ too soon are no repeat of this length.
            needed = max(0, length - agreed)
            alike = defaultdict(list)
            for member in order[start:end]:
                if len(prefixes[member]) >= needed:
                    alike[prefixes[member][:needed]].append(member)
            for members in alike.values():
                if len(members) > 1:
                    yield agreed, members
        if depth > 0 and (not open_intervals or open_intervals[-1][0] < depth):
            open_intervals.append((depth, start))


def _farthest(suffixes: list[bytes], prefixes: list[bytes], length: int) -> np.ndarray:
    """For each entry how far its farthest repeat reaches into its suffix; 0 without any."""
    reach = np.zeros(len(suffixes), dtype=np.int32)
    for agreed, members in repeat_groups(suffixes, prefixes, length):
        reach[members] = np.maximum(reach[members], agreed)
    return reach


def _reach_finder(length: int):
    key = ["gram", "one", "two"]

    def reaches(rows: pd.DataFrame, starts: list[int]) -> pd.DataFrame:
        before, after = rows["before"].to_numpy(), rows["after"].to_numpy()
        left, right = np.zeros(len(rows), np.int32), np.zeros(len(rows), np.int32)
        for start, end in zip(starts, starts[1:]):
            if end - start > 1:
                own = before[start:end].tolist(), after[start:end].tolist()
                right[start:end] = _farthest(own[1], own[0], length)
                if right[start:end].any():
                    left[start:end] = _farthest(own[0], own[1], length)
        return rows[["gram", "high", "low"]].assign(before=left, after=right)[(right > 0) & rows["single"].to_numpy()]

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by group; a group may run on into the next batch."""
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            keys = batch[key].to_numpy()
            starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1)]
            yield reaches(batch.iloc[:starts[-1]], starts)
            rest = batch.iloc[starts[-1]:]
        if rest is not None:
            yield reaches(rest, [0, len(rest)])

    return find


def _context_cutter(length: int, gram: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, wanted in zip(batch["text"], batch["wanted"]):
                for entry in wanted:
                    place = entry["place"]
                    before = text[max(0, place - length + gram):place][::-1]
                    rows.append((entry["gram"], entry["high"], entry["low"], entry["single"], entry["parts"], before,
                                 text[place:place + length]))
            yield pd.DataFrame(rows, columns=[column.split()[0] for column in CONTEXTS.split(", ")])

    return cut


def _keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, the text's bytes, and a hash that tells texts of equal ids apart."""
    text = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))


def _repeated_anchors(scratch: Scratch, long_texts: DataFrame, length: int, gram: int) -> DataFrame:
    """The anchors whose gram occurs more than once in the corpus; no other can lie in a repeat."""
    anchors = scratch.stage(long_texts.mapInPandas(_anchor_rows(length, gram), ANCHORS), "anchors")
    repeated = scratch.stage(anchors.groupBy("gram").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("gram"), "grams")
    kept = scratch.stage(anchors.join(repeated, "gram").select(*anchors.columns), "repeated-anchors")
    scratch.drop(anchors, repeated)
    return kept


def repeated_spans(texts: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """``doc_id``, ``text_key`` and ``spans`` (``start``, ``end``) of bytes inside repeated strings."""
    scratch = Scratch(texts.sparkSession)
    long_texts = texts.where((F.octet_length("text") >= length) & F.col("doc_id").isNotNull())
    anchors = _repeated_anchors(scratch, long_texts, length, gram)
    contexts = scratch.stage(anchors.groupBy("gram", "high", "low").agg(
        F.count(F.lit(1)).alias("places"), F.min(F.struct("doc_id", "text_key", "place")).alias("at")), "contexts")
    # Contexts that occur once need the suffix array, if their anchor has others.
    mixed = scratch.stage(contexts.groupBy("gram").agg(
        F.count(F.lit(1)).alias("rows"), F.min("places").alias("fewest")).where("rows > 1 AND fewest = 1").select(
        "gram", F.ceil(F.col("rows") / BLOCK_ROWS).alias("parts")), "mixed")
    wanted = contexts.join(mixed, "gram").groupBy("at.doc_id", "at.text_key").agg(F.collect_list(F.struct(
        "at.place", "gram", "high", "low", (F.col("places") == 1).alias("single"), "parts")).alias("wanted"))
    sides = scratch.stage(long_texts.join(wanted, ["doc_id", "text_key"]).dropDuplicates(["doc_id", "text_key"]).select(
        "text", "wanted").mapInPandas(_context_cutter(length, gram), CONTEXTS), "sides")
    # Every part of a group meets every other and itself, each two in a group of their own.
    part, other = F.pmod("high", "parts"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    met = sides.select("*", part.alias("part"), other.alias("other")).select(
        "gram", "high", "low", "single", "before", "after",
        F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"))
    key = ["gram", "one", "two"]
    found = met.repartition(*key).sortWithinPartitions(*key).mapInPandas(_reach_finder(length), REACHES)
    # An anchor's contexts that occur more than once are repeated from end to end.
    whole = contexts.where("places > 1").select(
        "gram", "high", "low", F.lit(length - gram).alias("before"), F.lit(length).alias("after"))
    reach = scratch.stage(found.unionByName(whole).groupBy("gram", "high", "low").agg(
        F.max("before").alias("before"), F.max("after").alias("after")), "reaches")
    spans = scratch.stage(anchors.join(reach, ["gram", "high", "low"]).groupBy("doc_id", "text_key").agg(F.collect_list(F.struct(
        F.greatest(F.col("place") - F.col("before"), F.lit(0)).alias("start"),
        (F.col("place") + F.col("after")).alias("end"))).alias("spans")), "spans")
    scratch.drop(anchors, contexts, mixed, sides, reach)
    return spans


def _cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for text, own in zip(texts, spans):
        kept, removed, runs, at = [], 0, 0, 0
        for start, end in sorted((span["start"], min(span["end"], len(text))) for span in own) if own is not None else ():
            if end <= at:
                continue
            if start > at or not runs:
                kept.append(text[at:start])
                runs += 1
                at = start
            removed += end - at
            at = end
        rows.append((len(text), removed, runs, b"".join([*kept, text[at:]])))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes.

    A byte goes if it lies in a string of ``length`` bytes that starts anywhere
    else too, in the same text or another. A null text is empty. Rows without an
    id stay whole. Cuts may split a character, hence bytes.
    """
    texts = _keyed(docs)
    spans = repeated_spans(texts, length, gram)
    cut = pandas_udf(_cut, CUT)
    return texts.join(spans, ["doc_id", "text_key"], "left").select(
        "doc_id", cut("text", "spans").alias("cut")).select("doc_id", "cut.*")


def documents_without_repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur twice, as counts and a digest."""
    kept = remove_repeats(read_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
