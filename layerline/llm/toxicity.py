"""Scoring texts for toxicity by their nearest labelled examples.

Words and word beginnings that labelled texts show to go with toxicity form the
vocabulary; beginnings catch inflected and compound forms. Texts become TF-IDF
vectors over it, with document frequencies counted over the whole corpus. For
each text the labelled examples with the highest cosine are found exactly: an
inverted index keeps, for each term and block of examples, the largest weight,
so blocks that cannot reach the best examples so far are never opened. The
neighbours vote by similarity, and are returned as evidence. How often such a vote
is right is learnt from the examples themselves, each judged by the others, so that
a score is the probability of the label.

Words that go with no label are left out of the vectors: they are most of a text, and
with them the nearest examples are those on the same subject, toxic or not.

Only the model, which is bounded by ``EXAMPLES``, is sent to the executors; the corpus
is scored where it is read, without a shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

from layerline.llm.similarity_join import join_similar
from layerline.sources.landing import read_table
from layerline.sources.staging import staged

# The bound of the model: labelled texts it learns from.
EXAMPLES = 20_000
# A term must lie this many standard deviations above its expected count in toxic texts.
LEAST_DEVIATION = 8.0
LEAST_TEXTS = 5
STEM_LETTERS = range(4, 11)
NEIGHBOURS = 15
BLOCK = 512
# The share of toxic texts without any term counts as a neighbour of this similarity.
PRIOR_WEIGHT = 0.25

_WORD = re.compile(r"\w+")
SCORED = "score double, evidence array<struct<doc_id:long,similarity:double,toxic:int>>"


def word_terms(word: str) -> list[str]:
    """The word, and its beginnings marked with a star."""
    return [word, *(f"{word[:letters]}*" for letters in STEM_LETTERS if len(word) > letters)]


def _text_words(text: str | None) -> Counter:
    return Counter(_WORD.findall((text or "").lower()))


class Vocabulary:
    """Numbers of the chosen terms, the most telling first, and the terms of words met before.

    A word counts as its most telling term only: its beginnings are nested, and
    together would outweigh the other words.
    """

    def __init__(self, terms: Iterable[str]) -> None:
        self.numbers = {term: number for number, term in enumerate(terms)}
        self.known: dict[str, int] = {}

    def counts(self, text: str | None) -> dict[int, int]:
        """How often each term occurs in ``text``."""
        if len(self.known) > 500_000:
            self.known.clear()
        found: dict[int, int] = {}
        known, numbers = self.known, self.numbers
        for word, count in _text_words(text).items():
            own = known.get(word)
            if own is None:
                own = known[word] = min((numbers[term] for term in word_terms(word) if term in numbers), default=-1)
            if own >= 0:
                found[own] = found.get(own, 0) + count
        return found


class ExampleIndex:
    """Labelled examples by term, in blocks with their largest weights."""

    def __init__(self, vocabulary: Vocabulary, frequencies: np.ndarray, texts: int,
                 examples: list[tuple[int, int, dict[int, int]]]) -> None:
        self.vocabulary = vocabulary
        self.idf = np.log((1 + texts) / (1 + frequencies)) + 1
        share = sum(toxic for _, toxic, _ in examples) / max(1, len(examples))
        bare = [toxic for _, toxic, counts in examples if not counts]
        self.prior = (sum(bare) + share) / (len(bare) + 1)
        # Alike examples lie in one block, which keeps the other blocks' bounds low.
        vectors = sorted(((toxic, self.vector(counts), doc_id) for doc_id, toxic, counts in examples if counts),
                         key=lambda example: (example[0], example[1][0].tolist(), example[2]))
        self.toxic = np.array([toxic for toxic, _, _ in vectors], dtype=np.int64)
        self.ids = np.array([doc_id for _, _, doc_id in vectors], dtype=np.int64)
        self.blocks = -(-len(vectors) // BLOCK)
        rows = np.repeat(np.arange(len(vectors)), [len(terms) for _, (terms, _), _ in vectors])
        terms = np.concatenate([terms for _, (terms, _), _ in vectors] or [np.zeros(0, np.int64)])
        weights = np.concatenate([weights for _, (_, weights), _ in vectors] or [np.zeros(0)])
        order = np.lexsort((rows, terms))
        self.rows, self.weights = rows[order], weights[order]
        slot = terms[order] * self.blocks + self.rows // BLOCK
        self.starts = np.searchsorted(slot, np.arange(len(self.idf) * self.blocks + 1))
        self.largest = np.zeros(len(self.idf) * self.blocks)
        np.maximum.at(self.largest, slot, self.weights)
        self.largest = self.largest.reshape(len(self.idf), self.blocks)
        self.slope, self.offset = 1.0, 0.0

    def vector(self, counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """Terms and weights of a text, of length 1."""
        terms = np.array(sorted(counts), dtype=np.int64)
        weights = (1 + np.log([counts[term] for term in terms.tolist()])) * self.idf[terms]
        return terms, weights / np.sqrt((weights * weights).sum())

    def nearest(self, terms: np.ndarray, weights: np.ndarray, most: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the ``most`` nearest examples that share a term; of equal ones the first."""
        bounds = weights @ self.largest[terms]
        places, cosines = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bounds, kind="stable"):
            bound = bounds[block]
            if bound <= 0 or len(cosines) == most and bound < cosines[-1] - 1e-12:
                break
            sums = np.zeros(BLOCK)
            for term, weight in zip(terms.tolist(), weights.tolist()):
                start, end = self.starts[term * self.blocks + block:term * self.blocks + block + 2]
                if start < end:
                    sums[self.rows[start:end] - block * BLOCK] += weight * self.weights[start:end]
            met = np.flatnonzero(sums)
            places = np.concatenate([places, met + block * BLOCK])
            cosines = np.concatenate([cosines, sums[met]])
            best = np.lexsort((places, -cosines))[:most]
            places, cosines = places[best], cosines[best]
        return places, cosines

    def vote(self, counts: dict[int, int], own_id: int | None = None) -> tuple[float, np.ndarray, np.ndarray]:
        """The share of toxic neighbours by similarity, and their places and cosines; ``own_id`` is no neighbour."""
        if not counts:
            return self.prior, np.zeros(0, np.int64), np.zeros(0)
        places, cosines = self.nearest(*self.vector(counts), NEIGHBOURS + (own_id is not None))
        if own_id is not None:
            others = self.ids[places] != own_id
            places, cosines = places[others][:NEIGHBOURS], cosines[others][:NEIGHBOURS]
        toxic = float(cosines @ self.toxic[places])
        return (PRIOR_WEIGHT * self.prior + toxic) / (PRIOR_WEIGHT + float(cosines.sum())), places, cosines

    def calibrate(self, votes: np.ndarray, toxic: np.ndarray) -> None:
        """Learn from votes with a known outcome how probable the label is at each vote."""
        self.slope, self.offset = fit_logistic(_logit(votes), toxic)

    def score(self, text: str | None) -> tuple[float, list[dict]]:
        """The probability that ``text`` is toxic, and the neighbours that speak for and against it."""
        vote, places, cosines = self.vote(self.vocabulary.counts(text))
        score = float(_probability(self.slope * _logit(vote) + self.offset))
        return score, [{"doc_id": i, "similarity": s, "toxic": t} for i, s, t in zip(
            self.ids[places].tolist(), cosines.tolist(), self.toxic[places].tolist())]


def _logit(share: np.ndarray | float) -> np.ndarray | float:
    share = np.clip(share, 1e-4, 1 - 1e-4)
    return np.log(share / (1 - share))


def _probability(logit: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-logit))


def fit_logistic(x: np.ndarray, outcome: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through ``outcome`` (0 or 1) over ``x``.

    A weak pull towards slope 1 and offset 0 keeps them finite where ``x`` tells the
    outcomes apart without fault. A slope that isn't positive, or a single kind of
    outcome, says nothing about ``x``: then they are 1 and 0.
    """
    if not 0 < outcome.sum() < len(outcome):
        return 1.0, 0.0
    inputs, start = np.stack([x, np.ones(len(x))], axis=1), np.array([1.0, 0.0])

    def loss(at: np.ndarray) -> float:
        logits = inputs @ at
        return float((np.logaddexp(0, logits) - outcome * logits).sum() + ((at - start) ** 2).sum() / 2)

    at = start
    for _ in range(100):
        expected = _probability(inputs @ at)
        slope = inputs.T @ (expected - outcome) + at - start
        curve = (inputs * (expected * (1 - expected))[:, None]).T @ inputs + np.eye(2)
        step = np.linalg.solve(curve, slope)
        while loss(at - step) > loss(at) and np.abs(step).max() > 1e-9:
            step = step / 2
        at = at - step
        if np.abs(step).max() <= 1e-9:
            break
    return (float(at[0]), float(at[1])) if at[0] > 0 else (1.0, 0.0)


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts and toxic texts that have each term, summed per batch."""
    for batch in batches:
        texts, toxic = Counter(), Counter()
        for text, label in zip(batch["text"], batch["toxic"]):
            terms = {term for word in _text_words(text) for term in word_terms(word)}
            texts.update(terms)
            if label:
                toxic.update(terms)
        yield pd.DataFrame({"term": list(texts), "texts": list(texts.values()), "toxic": [toxic[t] for t in texts]})


def _frequency_counter(vocabulary: Broadcast):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, texts = Counter(), 0
        for batch in batches:
            for text in batch["text"]:
                found.update(vocabulary.value.counts(text).keys())
            texts += len(batch)
        yield pd.DataFrame({"term": [-1, *found], "texts": [texts, *found.values()]})

    return count


def choose_terms(examples: DataFrame) -> list[str]:
    """The terms that occur in toxic examples far more often than chance explains, the most telling first.

    A term tells as much as the share of toxic texts among those that have it, by
    the lower end of its 90 % confidence interval (Wilson's); half is the least.
    """
    total, toxic = examples.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < total:
        return []
    share = toxic / total
    expected = F.col("texts") * share
    deviation = (F.col("toxic") - expected) / F.sqrt(expected * (1 - share) * (1 - F.col("texts") / (total + 1)))
    counts = examples.mapInPandas(_count_terms, "term string, texts long, toxic long").groupBy("term").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    own, texts, z = F.col("toxic") / F.col("texts"), F.col("texts"), 1.64
    telling = (own + z * z / 2 / texts - z * F.sqrt(own * (1 - own) / texts + z * z / 4 / texts / texts)) / (1 + z * z / texts)
    chosen = counts.where((texts >= LEAST_TEXTS) & (deviation >= LEAST_DEVIATION) & (telling > 0.5))
    return [row["term"] for row in chosen.orderBy(telling.desc(), "term").select("term").collect()]


def fit(docs: DataFrame, labels: DataFrame, most_examples: int = EXAMPLES) -> ExampleIndex:
    """The model of ``labels`` (``doc_id``, ``toxic``) over ``docs`` (``doc_id``, ``text``).

    At most ``most_examples`` labelled documents are used, chosen by id hash.
    Near copies with the same label count once, so that one copied text does not make
    its words look toxic. Without both kinds of labels there are no terms, and every text gets
    the share of toxic examples, 0 without any labels.
    """
    chosen = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select(
        "doc_id", F.col("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "toxic").limit(most_examples)
    labelled = staged(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled")
    classes = join_similar(labelled).select("doc_id", "class_id").distinct()
    examples = staged(labelled.join(classes, "doc_id").groupBy("class_id", "toxic").agg(
        F.min(F.struct("doc_id", "text")).alias("one")).select("one.doc_id", "toxic", "one.text"), "examples")
    vocabulary = Vocabulary(choose_terms(examples))
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    frequencies, texts = np.zeros(len(vocabulary.numbers)), 0
    counted = docs.select("text").mapInPandas(_frequency_counter(shared), "term long, texts long")
    for term, count in counted.groupBy("term").agg(F.sum("texts")).collect():
        if term < 0:
            texts = count
        else:
            frequencies[term] = count

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = [shared.value.counts(text) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"],
                                "terms": [list(c) for c in counts], "counts": [list(c.values()) for c in counts]})

    rows = examples.mapInPandas(vectors, "doc_id long, toxic int, terms array<int>, counts array<int>").collect()
    model = ExampleIndex(vocabulary, frequencies, texts, [
        (row["doc_id"], row["toxic"], dict(zip(row["terms"], row["counts"]))) for row in rows])
    uncalibrated = docs.sparkSession.sparkContext.broadcast(model)

    def votes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = uncalibrated.value
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "vote": [
                index.vote(index.vocabulary.counts(text), doc_id)[0] for doc_id, text in zip(batch["doc_id"], batch["text"])]})

    known = examples.select("doc_id", "toxic", "text").mapInPandas(votes, "toxic int, vote double").collect()
    model.calibrate(np.array([row["vote"] for row in known]), np.array([row["toxic"] for row in known]))
    return model


def with_scores(docs: DataFrame, model: ExampleIndex, into: str = "toxicity") -> DataFrame:
    """``docs`` with a struct column ``into`` of ``score`` and ``evidence``, replacing one of that name.

    The score lies between 0 and 1. A text without terms, such as an empty or
    null one, gets the share of toxic texts among such examples and no evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @pandas_udf(SCORED)
    def score(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.score(text) for text in texts], columns=["score", "evidence"])

    # Otherwise a filter on the score would be moved below it and score every text once more.
    return docs.withColumn(into, score.asNondeterministic()("text"))


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score under ``threshold``, columns as they were."""
    model = fit(docs, labels.where(~held_out(F.col("doc_id"))))
    return with_scores(docs, model, "__toxicity").where(F.col("__toxicity.score") < threshold).select(*docs.columns)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity score, learnt from the labels of documents that are not held out."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = with_scores(docs, fit(docs, labels))
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                         "toxicity.score", (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"))
