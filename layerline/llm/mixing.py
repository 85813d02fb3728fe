"""Mixing sources to target weights by entropy balancing.

Each source has a budget of words. Of all document rates that meet it, the
operator takes those nearest to "every document once" in relative entropy. They
are exponentially tilted, ``min(ceiling, exp(tilt * size))``, with one tilt per
source, which solves a convex dual problem. Newton steps find all tilts at
once: each step sums the tilted sizes and their slope per source over the
size histogram of the corpus, so that a step never reads the texts again and a
source of any length costs one row per distinct size.

Rates become whole copies by passing the rounding error on from long documents
to short ones. What is left over in the end is about half of a short document.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerline.llm.rows import numbered
from layerline.sources.landing import read_table
from layerline.sources.staging import staged

WEIGHTS = (1.0, 2.0, 3.0)
CEILING = 3
TOLERANCE = 1e-6
# Documents whose rates are rounded together; hashing deals a source to as many groups as it needs.
ROUNDED_TOGETHER = 2_000


def count_words(text: Column) -> Column:
    """How many runs of anything but ASCII white space ``text`` has; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, ceiling: float = CEILING) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from ``sizes``, one row per source with its ``source_size``.

    Sources in code point order, null last, take the weights in turn and share
    the sum of all sizes by them. No target exceeds ``ceiling`` times its
    source's size; what is left over goes to the other sources by weight. All
    windows here run over one short row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.row_number().over(by_name) - 1) % len(weights) + 1)
    limited = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(ceiling))
    # In order of limit per weight, the sources at their limit come first.
    fill = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, later = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    level = (total - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    leveled = limited.withColumn("level", level).withColumn("place", F.row_number().over(fill))
    unlimited = F.when(F.col("most") >= F.col("weight") * F.col("level"), F.struct("place", "level"))
    open_level = F.min(unlimited).over(Window.partitionBy())["level"]
    shared = F.col("weight") * F.coalesce(open_level, F.lit(math.inf))
    return leveled.select("source", "source_size", F.least("most", shared).alias("target"))


def solve_tilts(histogram: DataFrame, targets: DataFrame, ceiling: float = CEILING,
                tolerance: float = TOLERANCE) -> DataFrame:
    """``targets`` with each source's ``tilt``.

    ``histogram`` has ``source``, ``size`` and ``rows``, sizes above 0. Newton
    steps on the logarithm of the tilted sum are kept inside a bracket that
    every step narrows, and halve it where they would leave it.
    """
    spread = histogram.groupBy("source").agg(F.min("size").alias("least"))
    # At the upper end every document has the highest rate; at the lower end all but vanish.
    state = staged(targets.join(spread, targets["source"].eqNullSafe(spread["source"])).select(
        targets["source"], "source_size", "target", F.lit(0.0).alias("tilt"),
        ((-50.0 - F.log1p("source_size")) / F.col("least")).alias("low"),
        (F.lit(math.log(ceiling)) / F.col("least")).alias("high")), "tilts")
    while True:
        power = F.col("tilt") * F.col("size")
        rate = F.least(F.exp(power), F.lit(float(ceiling)))
        words = F.col("rows") * F.col("size") * rate
        slope = F.when(power < math.log(ceiling), words * F.col("size")).otherwise(0.0)
        sums = histogram.join(state, histogram["source"].eqNullSafe(state["source"])).groupBy(
            state["source"], "source_size", "target", "tilt", "low", "high").agg(
            F.sum(words).alias("words"), F.sum(slope).alias("slope"))
        off = F.col("words") - F.col("target")
        low = F.when(off < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(off > 0, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") - F.try_divide(F.col("words") * F.log(F.col("words") / F.col("target")), F.col("slope"))
        done = (F.abs(off) <= tolerance * F.col("target")) | (high - low <= 1e-15)
        moved = sums.select("source", "source_size", "target", "tilt", low.alias("low"), high.alias("high"),
                            step.alias("step"), done.alias("done"))
        inside = (F.col("step") > F.col("low")) & (F.col("step") < F.col("high"))
        state = staged(moved.select(
            "source", "source_size", "target",
            F.when(F.col("done"), F.col("tilt")).when(inside, F.col("step"))
            .otherwise((F.col("low") + F.col("high")) / 2).alias("tilt"), "low", "high", "done"), "tilts")
        if state.where(~F.col("done")).isEmpty():
            return state.drop("low", "high", "done")
        state = state.drop("done")


def _round_rates(group: pd.DataFrame) -> pd.DataFrame:
    """Whole copies for one group, longest documents first, each passing its error on."""
    group = group.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable")
    copies, owed = [], 0.0
    for size, rate in zip(group["size"].tolist(), group["rate"].tolist()):
        owed += size * rate
        taken = min(max(math.floor(owed / size + 0.5), 0), CEILING) if size else 1
        owed -= taken * size
        copies.append(taken)
    return group.assign(copies=copies).drop(columns=["rate", "part"])


def mix_sizes(sized: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """``sized`` (``doc_id``, ``source``, ``size``) with ``source_size``, ``target`` and ``copies``, from 0 to 3.

    Documents without words are kept once; they count for nothing. Rows that
    repeat are rounded one by one. Further columns of ``sized`` stay.
    """
    sized = staged(sized, "sizes")
    histogram = staged(sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("rows")), "histogram")
    sizes = histogram.groupBy("source").agg(
        F.sum(F.col("rows") * F.col("size")).alias("source_size"), F.sum("rows").alias("source_rows"))
    targets = staged(source_targets(sizes, weights), "targets")
    tilts = solve_tilts(histogram.where("size > 0"), targets.where("target > 0"))
    known = targets.join(tilts.select(F.col("source").alias("s"), "tilt"), F.col("source").eqNullSafe(F.col("s")),
                         "left").join(sizes.select(F.col("source").alias("r"), "source_rows"),
                                      F.col("source").eqNullSafe(F.col("r")))
    known = staged(known.select(F.col("source").alias("known"), "source_size", "target", "tilt", "source_rows"), "known")
    rate = F.least(F.exp(F.coalesce("tilt", F.lit(0.0)) * F.col("size")), F.lit(float(CEILING)))
    parts = F.ceil(F.col("source_rows") / ROUNDED_TOGETHER)
    rated = sized.join(known, F.col("source").eqNullSafe(F.col("known"))).select(
        *sized.columns, "source_size", "target", rate.alias("rate"),
        F.pmod(F.xxhash64(F.coalesce("doc_id", "size")), parts).alias("part"))
    rounded = rated.drop("rate", "part").withColumn("copies", F.lit(0)).schema
    return rated.groupBy("source", "part").applyInPandas(_round_rates, rounded)


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it, 0 to 3 times; columns as they were."""
    rows = numbered(docs)
    sized = rows.select("row", "doc.doc_id", "doc.source", count_words(F.col("doc.text")).alias("size"))
    copies = mix_sizes(sized, weights).where("copies > 0").select("row", "copies")
    return rows.join(copies, "row").select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    docs = read_table(spark, sf_dir, "documents")
    mixed = mix_sizes(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
