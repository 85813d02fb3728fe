"""Removing passages that several documents share: runs of consecutive sentences that occur earlier in the corpus.

Runs of several consecutive sentences are hashed: the fewest that hold ``RUN_WORDS``
words, from each sentence on and back from each. Runs are compared over the whole corpus. The
first place of a run, by document id and place, stays; sentences that a later place
of any run covers are removed. A passage that was copied into many documents so
remains in one of them, and one that a text repeats itself remains once.

Passages are often cut in mid-sentence, and some texts hardly have a full stop. A
long sentence therefore counts as several, which start where a pair of words has the
least hash among its neighbours. Such places lie at the same words in every text.

Only hashes and places are shuffled to find the runs; a run that very many
documents share is first reduced to its first place, and then joined back as a
table of its own, which lets Spark split it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

from layerline.sources.landing import read_table
from layerline.sources.staging import Scratch

RUN_SENTENCES = 2
RUN_WORDS = 20
# A sentence of more words counts as several, which start more than NEAR words apart and from its ends.
LONG_WORDS = 8
NEAR = 3

# A sentence ends with closing marks or a line break, and includes the white space behind them.
_END = re.compile(r"(?:[.!?]+(?=\s)|[。！？]+|\n)\s*")
_WORD = re.compile(r"\w+")

RUNS = "doc_id long, first int, end int, high long, low int"
KEPT = "n_sentences long, n_removed long, text string"


def split_sentences(text: str | None) -> list[str]:
    """The sentences of ``text``; joined, they are the text."""
    text = text or ""
    ends = [0, *(match.end() for match in _END.finditer(text)), len(text)]
    return [text[start:end] for start, end in zip(ends, ends[1:]) if start < end]


class WordHashes(dict):
    """Hashes of words, whatever their case, kept for reuse."""

    def __missing__(self, word: str) -> int:
        if len(self) > 1_000_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word.lower())
        return value


def sentence_starts(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Places of the words that start a sentence or a part of a long one, and the end; ``lengths`` are those of the sentences."""
    pairs = np.full(len(words) + 1 + 2 * NEAR, np.iinfo(np.uint64).max, dtype=np.uint64)
    own = pairs[NEAR:NEAR + len(words) + 1]
    own[1:-1] = (words[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ words[1:]) * np.uint64(0xC2B2AE3D27D4EB4F) | np.uint64(1)
    own[np.cumsum(lengths)] = own[0] = own[-1] = 0
    least = own.copy()
    for shift in range(2 * NEAR + 1):
        np.minimum(least, pairs[shift:shift + len(own)], out=least)
    long = np.append(np.repeat(lengths > LONG_WORDS, lengths), False)
    return np.flatnonzero((own == least) & (long | (own == 0)))


def find_runs(starts: np.ndarray, run_words: int) -> np.ndarray:
    """First words and ends of the runs: the fewest sentences, several at least, with ``run_words`` words, from each on and back."""
    places = np.arange(len(starts))
    ends = np.maximum(np.searchsorted(starts, starts + run_words), places + RUN_SENTENCES)
    firsts = np.minimum(np.searchsorted(starts, starts - run_words, side="right") - 1, places - RUN_SENTENCES)
    on, back = ends < len(starts), firsts >= 0
    # Both places in one number sort much faster than pairs.
    runs = np.unique(np.concatenate([starts[on] << 32 | starts[ends[on]], starts[firsts[back]] << 32 | starts[back]]))
    return np.stack([runs >> 32, runs & 0xFFFFFFFF], axis=1)


def _run_finder(run_words: int):
    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            ids, places, digests = [], [np.zeros((0, 2), np.int64)], []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                sentences = [_WORD.findall(sentence) for sentence in split_sentences(text)]
                lengths = np.array([len(words) for words in sentences], dtype=np.int64)
                if lengths.sum() < run_words:
                    continue
                words = np.fromiter(map(known.__getitem__, chain.from_iterable(sentences)), np.uint64, lengths.sum())
                found = find_runs(sentence_starts(words, lengths), run_words)
                hashed = words.tobytes()
                digests += [xxhash.xxh3_128_digest(hashed[8 * first:8 * end]) for first, end in found.tolist()]
                places.append(found)
                ids += [doc_id] * len(found)
            halves = np.frombuffer(b"".join(digests), dtype=np.int64).reshape(-1, 2)
            firsts, ends = np.concatenate(places).astype(np.int32).T
            yield pd.DataFrame({"doc_id": np.array(ids, dtype=np.int64), "first": firsts, "end": ends,
                                "high": halves[:, 0], "low": halves[:, 1].astype(np.int32)})

    return runs


def repeated_runs(docs: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """``doc_id`` and ``spans``, its runs that occur earlier in the corpus.

    A span has the places of its first word and end, the run's hash ``high``, and
    ``kept``: where the same text's first such run ends, which stays whole even if
    this one begins inside it.
    """
    scratch = Scratch(docs.sparkSession)
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    runs = scratch.stage(texts.mapInPandas(_run_finder(run_words), RUNS), "runs")
    earliest = runs.groupBy("high", "low").agg(
        F.min(F.struct("doc_id", "first", "end")).alias("earliest"), F.count(F.lit(1)).alias("places"))
    earliest = scratch.stage(earliest.where("places > 1").select("high", "low", "earliest"), "earliest")
    later = runs.join(earliest, ["high", "low"]).where(
        (F.col("doc_id") != F.col("earliest.doc_id")) | (F.col("first") != F.col("earliest.first")))
    kept = F.when(F.col("doc_id") == F.col("earliest.doc_id"), F.col("earliest.end")).otherwise(0).alias("kept")
    spans = scratch.stage(later.groupBy("doc_id").agg(F.collect_set(F.struct("first", "end", "high", kept)).alias("spans")), "spans")
    scratch.drop(runs, earliest)
    return spans


def _removed_words(words: np.ndarray, spans: Iterable[dict]) -> np.ndarray:
    """Which of a text's words its ``spans`` remove; those that the text doesn't have come from another one of the same id."""
    gone, hashed = np.zeros(len(words), dtype=bool), words.tobytes()
    for span in spans:
        digest = xxhash.xxh3_128_digest(hashed[8 * span["first"]:8 * span["end"]])
        if span["high"] == int.from_bytes(digest[:8], "little", signed=True):
            gone[max(span["first"], span["kept"]):span["end"]] = True
    return gone


def cut_words(sentences: list[str], lengths: list[int], gone: np.ndarray) -> tuple[int, str]:
    """How many sentences lose words, and the text without the words that are ``gone``."""
    kept, lost, at, whole = [], 0, 0, False
    for sentence, length in zip(sentences, lengths):
        own = gone[at:at + length]
        at += length
        # Marks without a word go with the sentence before them.
        whole = bool(own.all()) if length else whole
        if whole:
            lost += 1
        elif own.any():
            lost += 1
            places = [match.start() for match in _WORD.finditer(sentence)]
            edges = np.flatnonzero(np.diff(own, prepend=False, append=False)).tolist()
            start = 0
            for first, end in zip(edges[::2], edges[1::2]):
                kept.append(sentence[start:places[first] if first else 0])
                start = places[end] if end < length else len(sentence)
            kept.append(sentence[start:])
        else:
            kept.append(sentence)
    return lost, "".join(kept)


def _cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows, known = [], WordHashes()
    for text, own in zip(texts, spans):
        sentences = split_sentences(text)
        if own is None or text is None:
            rows.append((len(sentences), 0, text))
            continue
        words = [_WORD.findall(sentence) for sentence in sentences]
        lengths = list(map(len, words))
        hashed = np.fromiter(map(known.__getitem__, chain.from_iterable(words)), np.uint64, sum(lengths))
        rows.append((len(sentences), *cut_words(sentences, lengths, _removed_words(hashed, own))))
    return pd.DataFrame(rows, columns=["n_sentences", "n_removed", "text"])


def remove_repeated_passages(docs: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """Every row of ``docs`` with its ``text`` cut, and ``n_sentences`` and ``n_removed``, which replace such columns.

    ``n_removed`` counts the sentences that were removed, in part if they are long.
    Case, punctuation and white space don't tell runs apart. Null and empty
    texts have no sentences and stay as they are. Where texts of one id differ,
    each loses only what it repeats itself; what they have at the same place
    counts once. Rows without an id keep their texts.
    """
    columns = [c for c in docs.columns if c not in ("n_sentences", "n_removed")]
    spans = repeated_runs(docs, run_words).select(F.col("doc_id").alias("__id"), F.col("spans").alias("__spans"))
    cut = pandas_udf(_cut, KEPT)
    joined = docs.join(spans, F.col("doc_id") == F.col("__id"), "left").withColumn("__kept", cut("text", "__spans"))
    return joined.withColumn("text", F.col("__kept.text")).select(*columns, "__kept.n_sentences", "__kept.n_removed")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without passages that an earlier one has, and how many sentences lost words."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs)
