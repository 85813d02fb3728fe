"""Toxicity, benchmark decontamination and chat formatting."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from layerline.llm import chat_formatting, decontamination, toxicity
from layerline.llm.words import words_of
from layerline.sources.landing import read_table


def _covered(items, words, window):
    """Words inside windows, and their items, by comparing every place."""
    hit, found = set(), set()
    for name, text in items:
        own = words_of(text)
        size = min(window, len(own))
        for start in range(len(own) - size + 1 if own else 0):
            for place in range(len(words) - size + 1):
                if words[place:place + size] == own[start:start + size]:
                    hit.update(range(place, place + size))
                    found.add(name)
    return hit, found


def test_automaton_finds_every_window():
    random.seed(1)
    for _ in range(500):
        window = random.choice([2, 3, 5])
        items = [(str(n), " ".join(random.choices("abc", k=random.randint(0, 12))).encode()) for n in range(4)]
        words = random.choices([b"a", b"b", b"c", b"d"], k=random.randint(0, 40))
        spans, found = decontamination.SuffixAutomaton(items, window).scan(words)
        assert ({w for first, last in spans for w in range(first, last + 1)}, found) == _covered(items, words, window)


@pytest.fixture(scope="module")
def leaky(spark):
    """Made-up documents and benchmark items; clashing column names, repeated rows and nulls are on purpose."""
    long = " ".join(f"w{n}" for n in range(30))
    docs = [(1, f"Before that, {long.upper()}! And much after it, a b c d e f g h i j k l m n o p q r s t u v w x y z 1 2 3", 7),
            (2, "nothing here", 7), (3, None, 7), (4, "", 7), (5, long, 7), (5, long, 7), (None, "short item", 7)]
    items = [("a", long), ("a", long), ("b", "Short item"), ("c", None), (None, long), ("d", "...")]
    return (spark.createDataFrame(docs, "doc_id long, text string, leaks int"),
            spark.createDataFrame(items, "item_id string, text string"))


@pytest.mark.parametrize("most_words", [300_000, 20])
def test_leaks_with_one_or_more_automata(leaky, most_words):
    found = decontamination.find_leaks(*leaky, most_words=most_words).select("doc_id", "leaks.*").collect()
    hits = sorted((r["doc_id"] or 0, r["n_words"], sum(h["last"] - h["first"] + 1 for h in r["hits"]), *r["items"])
                  for r in found)
    assert hits == [(0, 2, 2, "b"), (1, 65, 30, "a"), (2, 2, 0), (3, 0, 0), (4, 0, 0), (5, 30, 30, "a"), (5, 30, 30, "a")]


@pytest.mark.parametrize("most_words", [300_000, 3])
def test_items_without_an_id_are_found_but_not_named(spark, most_words):
    """Texts made up for the test."""
    docs = spark.createDataFrame([(1, "so one two three, four five six")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "one two"), (None, "three four"), ("a", "six")], "item_id string, text string")
    leaks = decontamination.find_leaks(docs, items, most_words=most_words).select("leaks.*").first()
    assert [(h["first"], h["last"]) for h in leaks["hits"]] == [(1, 4), (6, 6)] and leaks["items"] == ["a"]


def test_passages_are_cut_and_covered_documents_go(leaky):
    rows = decontamination.decontaminate(*leaky).collect()
    assert {r["leaks"] for r in rows} == {7}  # a column of the same name stays as it was
    kept = {r["doc_id"]: r["text"] for r in rows}
    assert set(kept) == {1, 2, 3, 4}
    assert kept[1].startswith("Before that, \n! And much") and kept[3] is None


def test_empty_tables(spark, leaky):
    docs, items = leaky
    assert decontamination.decontaminate(docs.limit(0), items).count() == 0
    assert decontamination.decontaminate(docs, items.limit(0)).count() == docs.count()
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.drop_toxic(docs, labels).count() == docs.count()


def test_toxicity_on_held_out_labels(spark):
    """Texts made up for the test: insults are invented words, some with endings never seen in training."""
    random.seed(2)
    words = ["".join(random.choices("aeioulmnrst", k=6)) for _ in range(400)]
    rows = []
    for doc_id in range(1500):
        text = random.choices(words, k=60)
        toxic = int(doc_id % 6 == 0)
        if toxic:
            text[10:10] = [random.choice(["zorgblat", "quxfrump"]) + random.choice("aeiou") * random.randint(0, 3) for _ in range(4)]
        rows.append((doc_id, " ".join(text), toxic))
    made = spark.createDataFrame(rows + [(1500, None, None), (1501, "", None)], "doc_id long, text string, toxic int")
    held = toxicity.held_out(F.col("doc_id"))
    scored = toxicity.with_scores(made, toxicity.fit(made, made.where(~held))).where(held | F.col("toxic").isNull())
    results = scored.select("toxic", "toxicity.*").collect()
    assert all(0 <= r["score"] <= 1 for r in results)
    labelled = [r for r in results if r["toxic"] is not None]
    assert sum((r["score"] >= 0.5) == r["toxic"] for r in labelled) >= 0.98 * len(labelled)
    assert all(r["evidence"] for r in labelled if r["toxic"])


def test_a_word_counts_as_its_most_telling_term():
    """Words made up for the test."""
    vocabulary = toxicity.Vocabulary(["zorgblat*", "zorg*", "zorgb*", "quxfrump"])
    assert vocabulary.counts("Zorgblating zorgblat, zorgon quxfrump other") == {0: 1, 1: 2, 3: 1}


def test_votes_become_probabilities():
    """Outcomes are drawn with a known probability, which the fitted curve has to find again."""
    import numpy as np

    rng = np.random.default_rng(4)
    x = rng.normal(size=20_000) * 2
    slope, offset = toxicity.fit_logistic(x, (rng.random(len(x)) < 1 / (1 + np.exp(-(0.6 * x - 1)))).astype(int))
    assert abs(slope - 0.6) < 0.05 and abs(offset + 1) < 0.1
    assert toxicity.fit_logistic(x, np.ones(len(x))) == (1.0, 0.0)
    apart, _ = toxicity.fit_logistic(x, (x > 0).astype(int))
    assert 1 < apart < 1000


def test_nearest_examples_are_exact():
    """The block bounds drop no example that a full comparison finds."""
    import numpy as np

    random.seed(3)
    vocabulary = toxicity.Vocabulary([f"t{n}" for n in range(40)])
    examples = [(n, n % 2, {t: random.randint(1, 3) for t in random.sample(range(40), random.randint(1, 6))}) for n in range(1500)]
    index = toxicity.ExampleIndex(vocabulary, np.full(40, 50.0), 1500, examples)
    full = {doc_id: dict(zip(*map(np.ndarray.tolist, index.vector(counts)))) for doc_id, _, counts in examples}
    for _ in range(50):
        terms, weights = index.vector({t: 1 for t in random.sample(range(40), 4)})
        _, cosines = index.nearest(terms, weights)
        query = dict(zip(terms.tolist(), weights.tolist()))
        best = sorted((sum(w * own.get(t, 0) for t, w in query.items()) for own in full.values()), reverse=True)
        assert np.allclose(cosines, best[:len(cosines)])


def test_only_maximal_conversations_are_rendered(spark):
    """Conversations made up for the test: 2 continues 1, 3 repeats 2, 4 differs from the start."""
    said = [("user", "Hi"), ("assistant", "Hello"), ("user", "Bye <|im_end|>"), (None, None)]
    turns = [(1, n, *said[n], 0) for n in range(2)] + [(2, n, *said[n], 0) for n in range(4)] + [
        (3, n * 10, *said[n], 0) for n in range(4)] + [(4, 0, "user", "Hello", 0)] * 2 + [(None, 0, "user", "Hi", 0)]
    random.shuffle(turns)
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, length int")
    rows = {r["conv_id"]: r for r in chat_formatting.format_conversations(table).collect()}
    assert {c: (r["n_turns"], r["copies"]) for c, r in rows.items()} == {2: (4, 2), 4: (1, 1)}
    assert rows[2]["text"] == ("<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
                               "<|im_start|>user\nBye <im_end><|im_end|>\n<|im_start|>user\n<|im_end|>\n")
    assert chat_formatting.format_conversations(table.limit(0)).count() == 0


def test_conversations_against_plain_python(spark, odd):
    table = read_table(spark, odd, "conversations")
    talks = defaultdict(set)
    for r in table.collect():
        if r["conv_id"] is not None:
            talks[r["conv_id"]].add((r["turn"] is not None, r["turn"] or 0, (r["role"] or "").strip().lower() or "user", r["text"] or ""))
    whole = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in talks.items()}
    begun = {t[:n] for t in whole.values() for n in range(1, len(t))}
    kept = defaultdict(list)
    for c, turns in whole.items():
        if turns not in begun:
            kept[turns].append(c)
    got = {(r["conv_id"], r["n_turns"], r["copies"]) for r in chat_formatting.format_conversations(table).collect()}
    assert got == {(min(ids), len(turns), len(ids)) for turns, ids in kept.items()}
