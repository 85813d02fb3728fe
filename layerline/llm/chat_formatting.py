"""Rendering logged conversations as training texts, without cumulative snapshots.

A chat service logs a conversation again after every exchange, so that one
dialogue lies in the log many times, each time a few turns longer. A rolling
hash over the turns gives every prefix of every conversation a fingerprint. A
conversation whose whole fingerprint is also that of a shorter part of another
one is a snapshot of it; an anti-join drops those, and only what is left is
rendered. The comparison moves fingerprints only; texts are shuffled once, for
rendering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerline.sources.landing import read_table
from layerline.sources.staging import staged

DEFAULT_ROLE = "user"


def _said(turns: DataFrame) -> DataFrame:
    """The turns that belong to a conversation, with missing roles and texts filled in."""
    role = F.lower(F.trim("role"))
    return turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.when(role != "", role).otherwise(DEFAULT_ROLE).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """For each turn the fingerprint of its conversation up to there.

    Returns ``conv_id``, ``length`` (turns so far), ``high`` and ``low`` (128 bits
    of hash) and ``whole``, true for a conversation's last turn. A turn's hash
    holds its place, so that the running XOR depends on the order.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    said = F.struct("turn", "role", "text")
    # A row logged twice is one turn.
    once = turns.withColumn("before", F.lag(said).over(order)).where(~said.eqNullSafe(F.col("before")))
    placed = once.select("conv_id", "turn", "role", "text", F.row_number().over(order).alias("length"))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def rolling(salt: int) -> Column:
        return F.bit_xor(F.xxhash64(F.lit(salt), "length", "role", "text")).over(so_far)

    return placed.select("conv_id", "length", rolling(1).alias("high"), rolling(2).alias("low"),
                         F.lead("length").over(order).isNull().alias("whole"))


def maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns`` and ``copies`` of the conversations that no longer one begins with.

    Of equal conversations that with the smallest id stays; ``copies`` counts them.
    """
    whole = prefixes.where("whole").groupBy("high", "low").agg(
        F.min("conv_id").alias("conv_id"), F.max("length").alias("n_turns"), F.count(F.lit(1)).alias("copies"))
    begun = prefixes.where("NOT whole").select("high", "low").distinct()
    return whole.join(begun, ["high", "low"], "left_anti").select("conv_id", "n_turns", "copies")


def _render(said: Column) -> Column:
    """One text with a marked block for each turn. Markers inside a turn's own text lose their bars."""
    def block(turn: Column) -> Column:
        text = F.regexp_replace(turn["text"], r"<\|(im_start|im_end)\|>", "<$1>")
        return F.concat(F.lit("<|im_start|>"), turn["role"], F.lit("\n"), text, F.lit("<|im_end|>\n"))

    return F.array_join(F.transform(said, block), "")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per maximal conversation: ``conv_id``, ``n_turns``, ``copies`` and the rendered ``text``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns are ordered by number, then role and text; rows that repeat
    count once. A missing role is the user's, a missing text is empty, and rows
    without a ``conv_id`` belong to no conversation. A rendered conversation is
    one value, so its turns meet in one task.
    """
    said = _said(turns)
    kept = staged(maximal_conversations(staged(turn_prefixes(said), "prefixes")), "maximal")
    texts = said.join(kept, "conv_id", "left_semi").groupBy("conv_id").agg(
        _render(F.array_sort(F.collect_set(F.struct("turn", "role", "text")))).alias("text"))
    return kept.join(texts, "conv_id")


def formatted_conversations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every logged conversation that no longer one continues, rendered as one training text."""
    return format_conversations(read_table(spark, sf_dir, "conversations"))
