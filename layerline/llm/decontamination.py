"""Removing benchmark passages from training texts with a suffix automaton.

The word sequences of all benchmark items go into one generalised suffix
automaton. Every document streams its words through it once. After each word
the automaton's state and match length tell the longest run of words, ending
there, that occurs in some item; a run as long as a window is a leak. The cost
per document follows its length alone, however many items there are.

The automaton is sent to the executors. A benchmark of more words than
``AUTOMATON_WORDS`` is cut into several sets of items; each gets an automaton
and a pass of its own over the documents, so that none outgrows a worker.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

from layerline.llm.words import words_of
from layerline.sources.landing import read_table
from layerline.sources.staging import staged

WINDOW = 10
AUTOMATON_WORDS = 300_000
# Documents of which leaks cover more than this share go as a whole.
MAX_COVERAGE = 0.5

# The same words as words_of finds, with their places.
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")

LEAKS = "n_words long, hits array<struct<first:int,last:int>>, items array<string>, kept string"


class SuffixAutomaton:
    """All runs of words that occur in the given items, with the items of each window.

    A window is ``window`` consecutive words of an item, or the whole item if it
    has fewer. ``owners[state]`` maps a window's length to the items that have
    the window of that length in that state.
    """

    def __init__(self, items: Iterable[tuple[str | None, bytes]], window: int = WINDOW) -> None:
        self.edges: list[dict[bytes, int]] = [{}]
        self.links, self.lengths = [-1], [0]
        texts = [(name, words) for name, text in items if (words := words_of(text))]
        for _, words in texts:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.shortest = min((min(len(words), window) for _, words in texts), default=window)
        self.owners: dict[int, dict[int, set[str]]] = defaultdict(lambda: defaultdict(set))
        for name, words in texts:
            size = min(len(words), window)
            state = length = 0
            for word in words:
                state, length = self.edges[state][word], length + 1
                while length > size and self.lengths[self.links[state]] >= size:
                    state = self.links[state]
                    length = self.lengths[state]
                if length >= size:
                    self.owners[state][size].add(name)
        # The nearest state with windows on the way to the root, the state itself included.
        self.nearest = [-1] * len(self.links)
        for state in sorted(range(1, len(self.links)), key=self.lengths.__getitem__):
            self.nearest[state] = state if state in self.owners else self.nearest[self.links[state]]
        self.owners = {state: {size: tuple(names) for size, names in own.items()} for state, own in self.owners.items()}

    def _extend(self, last: int, word: bytes) -> int:
        known = self.edges[last].get(word)
        if known is not None and self.lengths[known] == self.lengths[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        state = self._add({}, self.lengths[last] + 1, 0)
        while last != -1 and word not in self.edges[last]:
            self.edges[last][word] = state
            last = self.links[last]
        if last != -1:
            known = self.edges[last][word]
            exact = self.lengths[known] == self.lengths[last] + 1
            self.links[state] = known if exact else self._split(last, word, known)
        return state

    def _split(self, last: int, word: bytes, known: int) -> int:
        clone = self._add(dict(self.edges[known]), self.lengths[last] + 1, self.links[known])
        self.links[known] = clone
        while last != -1 and self.edges[last].get(word) == known:
            self.edges[last][word] = clone
            last = self.links[last]
        return clone

    def _add(self, edges: dict[bytes, int], length: int, link: int) -> int:
        self.edges.append(edges)
        self.lengths.append(length)
        self.links.append(link)
        return len(self.links) - 1

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """The word spans (first, last) that windows cover, merged and in order, and the items of those windows."""
        edges, links, lengths, nearest, shortest = self.edges, self.links, self.lengths, self.nearest, self.shortest
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        state = length = 0
        for place, word in enumerate(words):
            target = edges[state].get(word)
            if target is None:
                while state:
                    state = links[state]
                    target = edges[state].get(word)
                    if target is not None:
                        length = lengths[state] + 1
                        break
                else:
                    length = 0
                    continue
            else:
                length += 1
            state = target
            if length < shortest:
                continue
            longest, at = 0, nearest[state]
            while at > 0:
                for size, names in self.owners[at].items():
                    if size <= length:
                        longest = max(longest, size)
                        found.update(names)
                at = nearest[links[at]]
            if longest:
                first = place - longest + 1
                while spans and spans[-1][1] >= first - 1:
                    first = min(first, spans.pop()[0])
                spans.append((first, place))
        return spans, found


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(out[-1][1], last))
        else:
            out.append((first, last))
    return out


def _without(text: bytes, spans: list[tuple[int, int]]) -> str:
    """``text`` with each span of words replaced by a line break."""
    words = [match.span() for match in _WORD.finditer(text)]
    kept, at = [], 0
    for first, last in spans:
        kept.append(text[at:words[first][0]])
        at = words[last][1]
    return b"\n".join([*kept, text[at:]]).decode("utf-8", "replace")


def _scanner(automaton: Broadcast):
    """A column function: (text bytes, leaks found before) to all leaks found so far."""

    @pandas_udf(LEAKS)
    def scan(texts: pd.Series, before: pd.Series, items: pd.Series) -> pd.DataFrame:
        rows = []
        for text, known, names in zip(texts, before, items):
            words = words_of(text)
            spans, found = automaton.value.scan(words)
            if len(known):
                spans = _merged([*spans, *((hit["first"], hit["last"]) for hit in known)])
            rows.append((len(words), [{"first": a, "last": b} for a, b in spans], sorted(found.union(names) - {None}),
                         _without(text, spans) if spans else None))
        return pd.DataFrame(rows, columns=["n_words", "hits", "items", "kept"])

    # Otherwise a filter on the result would be moved below it and scan every text once more.
    return scan.asNondeterministic()


def _item_sets(benchmark: DataFrame, most_words: int) -> Iterator[list[tuple[str | None, bytes]]]:
    """The items in sets of about ``most_words`` words at most, one set at a time on the driver."""
    words = F.regexp_count("text", F.lit("[0-9A-Za-z\\x{80}-\\x{10FFFF}]+"))
    items = benchmark.where("text IS NOT NULL").select(
        F.col("item_id").cast("string").alias("item"), F.encode("text", "UTF-8").alias("text"), words.alias("words"))
    sets = (items.agg(F.sum("words")).first()[0] or 0) // most_words + 1
    for part in range(sets):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(sets)) == part)
        yield [(row["item"], bytes(row["text"])) for row in own.select("item", "text").collect()]


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
               most_words: int = AUTOMATON_WORDS, into: str = "leaks") -> DataFrame:
    """``docs`` with a struct column ``into``, replacing one of that name.

    It holds the text's ``n_words``; ``hits``, the spans of words inside
    benchmark windows, from ``first`` to ``last``; ``items``, the item ids of
    those windows, sorted; and ``kept``, the text without the hits, null if there
    are none. A null text has no words. Items without a text are left out; those
    without an id are found like any other, but not named.
    """
    context = docs.sparkSession.sparkContext
    out = docs.withColumn(into, F.lit(None).cast(f"struct<{LEAKS.replace(' ', ':').replace(',:', ',')}>"))
    for number, items in enumerate(_item_sets(benchmark, most_words)):
        scan = _scanner(context.broadcast(SuffixAutomaton(items, window)))
        if number:  # each pass in a job of its own, so that a worker holds one automaton
            out = staged(out, "leaks")
        text = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
        before = [F.coalesce(f"{into}.{part}", F.array()) for part in ("hits", "items")]
        out = out.withColumn(into, scan(text, *before))
    return out


def _hit_words(leaks: str) -> Column:
    return F.aggregate(f"{leaks}.hits", F.lit(0).cast("long"), lambda n, hit: n + hit["last"] - hit["first"] + 1)


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """``docs`` without benchmark passages, columns as they were.

    Passages are cut out of the texts; a document of whose words they cover more
    than ``max_coverage`` goes as a whole. ``n_chars``, if there is one, is set anew
    where a text changed.
    """
    found = find_leaks(docs, benchmark, window, into="__leaks")
    kept = found.where(_hit_words("__leaks") <= F.col("__leaks.n_words") * max_coverage)
    text = F.coalesce("__leaks.kept", "text")
    chars = {"n_chars": F.when(F.col("__leaks.kept").isNull(), F.col("n_chars")).otherwise(F.length(text)).cast(
        docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return kept.withColumns({"text": text, **chars}).select(*docs.columns)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark windows, and a digest of the items they come from."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    hit = _hit_words("leaks")
    return found.select(
        "doc_id", "leaks.n_words", hit.alias("n_hit"), F.size("leaks.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaks.items", ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"))
