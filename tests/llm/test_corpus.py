"""Mixing, sharding, exact search and the pipeline."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from layerline.llm import mixing, sharding, vector_search
from layerline.sources.landing import read_table


def test_documents_keep_their_shard_when_one_joins(spark):
    tree = sharding.even_tree(7, rack_shards=2, region_racks=2)
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("slot"))
    placed = sharding.place(sharding.shard_documents(docs, tree), tree.grown(), into="grown")
    rows = placed.select("shard", "slot", "grown").toPandas()
    assert set(rows["grown"][rows["grown"] != rows["shard"]]) == {7}
    counts = rows.groupby("grown").size()
    assert len(counts) == 8 and counts.min() > 2300 and counts.max() < 2700
    for _, slots in rows.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_weights_draw_documents_within_their_subtree(spark):
    light = sharding.ShardTree({(0, 0, 0): 1, (0, 1, 1): 1, (1, 2, 2): 1, (1, 3, 3): 1})
    heavy = sharding.ShardTree({**light.weights, (1, 3, 3): 3})
    docs = sharding.place(sharding.place(spark.range(12_000), light, "id", "before"), heavy, "id", "after").toPandas()
    moved = docs[docs["before"] != docs["after"]]
    assert set(moved["after"]) <= {2, 3}  # only the region that gained weight takes documents
    assert abs((docs["after"] == 3).mean() - 0.5) < 0.03


def test_slots_across_blocks_and_odd_keys(spark):
    """Null and repeated keys still get slots without gaps, however small the blocks."""
    docs = spark.createDataFrame([(n % 50 or None,) for n in range(400)], "doc_id long")
    placed = sharding.with_slots(sharding.place(docs, sharding.even_tree(3)), block_rows=20).toPandas()
    assert len(placed) == 400
    for _, slots in placed.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    assert sharding.shard_documents(docs.limit(0), sharding.even_tree(3)).count() == 0
    with pytest.raises(ValueError):
        sharding.ShardTree({(0, 0, 0): 0})


def _targets(sizes):
    """Share by weight and hand on what is over three times a source's size, until nothing is."""
    weight = {s: (1, 2, 3)[n % 3] for n, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    fixed = {}
    while True:
        free = [s for s in sizes if s not in fixed]
        level = (sum(sizes.values()) - sum(fixed.values())) / max(1, sum(weight[s] for s in free))
        over = {s: 3 * sizes[s] for s in free if weight[s] * level > 3 * sizes[s] * (1 + 1e-12)}
        if not over:
            return fixed | {s: weight[s] * level for s in free}
        fixed |= over


def test_each_source_gets_its_share(spark):
    random.seed(6)
    rows = [(n, random.choice("aaaaaaabbbcde") if n % 17 else None, " w" * int(random.lognormvariate(3, 1))) for n in range(3000)]
    rows += [(3000, "tiny", "one two"), (3001, "empty", ""), (3002, "empty", None), (3003, "a", "again"), (3003, "a", "again")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    sized = docs.select("doc_id", "source", mixing.count_words(F.col("text")).alias("size"))
    mixed = mixing.mix_sizes(sized).toPandas()
    assert len(mixed) == len(rows) and mixed["copies"].between(0, 3).all()
    sizes = {s: sum(len((t or "").split()) for _, own, t in rows if own == s) for s in {r[1] for r in rows}}
    expected = _targets(sizes)
    for source, own in mixed.groupby("source", dropna=False):
        source = source if isinstance(source, str) else None
        assert own["target"].iloc[0] == pytest.approx(expected[source])
        assert (own["copies"] * own["size"]).sum() == pytest.approx(expected[source], rel=0.01, abs=3)
    again = mixing.mix_sizes(sized).toPandas()
    key = ["doc_id", "size"]
    assert again.sort_values(key)["copies"].tolist() == mixed.sort_values(key)["copies"].tolist()
    taken = mixing.mix_documents(docs)
    assert taken.columns == docs.columns and taken.count() == mixed["copies"].sum()
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_rows_without_ids_are_mixed_one_by_one(spark):
    """Texts made up for the test. Each source has its share, though ids are missing or shared."""
    random.seed(8)
    rows = [(None if n % 3 else 7, "ab"[n % 4 == 0], " w" * random.randint(1, 60)) for n in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    expected = _targets({s: sum(t.count("w") for _, own, t in rows if own == s) for s in "ab"})
    words = F.sum(mixing.count_words(F.col("text"))).alias("words")
    for source, taken in mixing.mix_documents(docs).groupBy("source").agg(words).collect():
        assert taken == pytest.approx(expected[source], rel=0.01)


@pytest.mark.parametrize("block_rows", [32_768, 100])
def test_search_against_all_products(spark, block_rows):
    """Vectors made up for the test: repeated ones give ties, and some are faulty."""
    rng = np.random.default_rng(7)
    vectors = [(int(n), [float(x) for x in rng.normal(size=8).round(1)]) for n in rng.permutation(500)]
    vectors += [(1000 + n, vectors[0][1]) for n in range(40)]
    faulty = [(2000, None), (2001, [1.0, None]), (2002, [float("nan")] * 8), (2003, [float("inf")] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame(vectors + faulty, "vec_id long, embedding array<double>")
    quantised = vector_search.quantise(table)
    index = vector_search.build_index(quantised, block_rows)
    found = vector_search.top_matches(index, quantised.where("vec_id % 20 = 0"), top=7, batch_queries=9).collect()
    assert vector_search.top_matches(index.limit(0), quantised).count() == 0
    whole = {i: np.floor(64 * np.array(v)) for i, v in vectors}
    expected = []
    for query in (i for i in whole if i % 20 == 0):
        best = sorted((-int(whole[query] @ own), i) for i, own in whole.items() if i != query)[:7]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, start=1)]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert vector_search.top_matches(index, quantised.limit(0)).count() == 0


def test_pipeline_over_odd_documents(spark, odd):
    docs = read_table(spark, odd, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, odd).columns == docs.columns, name
    out = corpus_pipeline.run(spark, odd)
    assert out.columns == [*docs.columns, "shard", "slot"]
    assert out.select("doc_id").distinct().join(docs, "doc_id", "left_anti").count() == 0
