"""Near-duplicates, repeated passages, repeated byte strings and web archives, against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from layerline.llm import passage_dedup, similarity_join, suffix_dedup, web_archives
from layerline.llm.words import words_of


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random ones, copies and near copies of two of them, and odd rows."""
    random.seed(4)
    words = [f"w{n}" for n in range(300)]
    rows = [" ".join(random.choices(words, k=random.randint(5, 120))) for _ in range(120)]
    for base in rows[:2]:
        for _ in range(40):
            copy = (base * 2).split()
            for _ in range(random.randint(0, 4)):
                copy[random.randrange(len(copy))] = random.choice(words)
            rows.append(" ".join(copy))
    rows += [None, "", "...", "one two", "One, two!", rows[5], rows[5]]
    return list(enumerate(rows, start=10))


def _jaccard_classes(rows, similarity=0.8):
    grams = {}
    for doc_id, text in rows:
        own = words_of((text or "").encode())
        size = min(5, len(own))
        grams[doc_id] = {tuple(own[n:n + size]) for n in range(len(own) - size + 1)} if own else set()
    links, first = defaultdict(int), {doc_id: doc_id for doc_id in grams}
    pairs = [(a, b) for a in grams for b in grams if a < b and grams[a] and
             len(grams[a] & grams[b]) >= similarity * len(grams[a] | grams[b])]
    for a, b in pairs:
        links[a] += 1
        links[b] += 1
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            least = min(first[a], first[b])
            changed |= first[a] != least or first[b] != least
            first[a] = first[b] = least
    return {doc_id: (first[doc_id], links[doc_id]) for doc_id in grams}


@pytest.mark.parametrize("block_rows", [256, 7])
def test_similar_documents(spark, texts, monkeypatch, block_rows):
    monkeypatch.setattr(similarity_join, "BLOCK_ROWS", block_rows)
    docs = spark.createDataFrame([(*row, 1) for row in texts] + [(None, "one two", 1)], "doc_id long, text string, links int")
    rows = similarity_join.join_similar(docs, recall=0.999999).collect()
    assert {r["doc_id"]: (r["class_id"], r["links"]) for r in rows} == _jaccard_classes(texts) | {None: (None, 0)}
    kept = similarity_join.drop_similar(docs).select("doc_id").collect()
    assert sorted(r[0] for r in kept) == sorted({c for c, _ in _jaccard_classes(texts).values()})


def test_one_row_of_each_class_stays_whatever_its_id(spark):
    """Texts made up for the test; ids are shared or missing, and rows repeat on purpose."""
    long = [" ".join(f"{letter}{n}" for n in range(40)) for letter in "abc"]
    rows = [(1, long[0]), (2, long[0] + " more"), (2, long[1]), (3, long[2]), (3, long[2]), (None, long[2]), (None, "alone"),
            (None, None), (None, None), (4, "")]
    docs = spark.createDataFrame([(*row, 0, "x") for row in rows], "doc_id long, text string, row int, doc string")
    kept = similarity_join.drop_similar(docs)
    assert kept.columns == docs.columns
    assert sorted(((r["doc_id"] or 0, r["text"] or "") for r in kept.collect())) == sorted(
        [(1, long[0]), (2, long[1]), (3, long[2]), (0, "alone"), (0, ""), (0, ""), (4, "")])


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert similarity_join.join_similar(none).count() == 0
    assert passage_dedup.remove_repeated_passages(none).count() == 0
    assert suffix_dedup.remove_repeats(none).count() == 0


def test_band_count_meets_the_recall():
    bands = similarity_join.band_count(0.8, 0.998, 5)
    assert 1 - (1 - 0.8 ** 5) ** bands >= 0.998 > 1 - (1 - 0.8 ** 5) ** (bands - 1)


def test_a_shared_passage_stays_in_its_first_document(spark):
    """The passage and its surroundings are made up for the test."""
    passage = " ".join(f"Sentence {n} of the passage has some words of its own." for n in range(6))
    rows = [(3, f"Other start here. {passage} Other end.", 0), (1, f"First one. {passage}", 0), (2, "Nothing. To see.", 0),
            (4, None, 0), (5, "", 0), (6, passage.upper().replace(".", "!"), 0)]
    out = passage_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, n_removed int"))
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in out.collect()}
    assert got == {1: (rows[1][1], 0), 2: (rows[2][1], 0), 3: ("Other start here. Other end.", 6), 4: (None, 0),
                   5: ("", 0), 6: ("", 6)}


def test_a_passage_without_full_stops(spark):
    """Words made up for the test."""
    passage = " ".join(f"word{n}" for n in range(50))
    docs = spark.createDataFrame([(n, f"Start {n}.\n{passage}\nEnd {n}.") for n in (1, 2)], "doc_id long, text string")
    texts = {r["doc_id"]: r["text"] for r in passage_dedup.remove_repeated_passages(docs).collect()}
    assert texts == {1: f"Start 1.\n{passage}\nEnd 1.", 2: "Start 2.\nEnd 2."}


def test_passages_cut_in_mid_sentence(spark):
    """Words made up for the test; each passage starts and ends inside sentences, and so does the place it is put."""
    random.seed(6)
    words = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("ab", "el", "in", "or", "um", "ys", "ath", "esk")]

    def prose(size):
        return [word + random.choice(["", "", "", "", "", "", "", "", ",", "."]) for word in random.choices(words, k=size)]

    rows, own = [], {}
    for n in range(40):
        source, before, after = prose(200), prose(33), prose(33)
        start = random.randrange(140)
        rows += [(n, " ".join(source)), (100 + n, " ".join(before + source[start:start + 55] + after))]
        own[100 + n] = before, after
    texts = dict(passage_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).select(
        "doc_id", "text").collect())
    assert all(texts[n] == text for n, text in rows if n < 100)
    left = []
    for n, (before, after) in own.items():
        kept = texts[n].split()
        assert kept[:30] == before[:30] and kept[-30:] == after[-30:]
        left.append(len(kept) - 66)
    assert max(left) < 28 and sum(left) < 40 * 11


def test_repeated_sentences_equal_brute_force(spark):
    """Sentences made up for the test; texts repeat their own and those of others."""
    random.seed(17)
    words = [f"w{n}" for n in range(60)]
    sentences = [" ".join(random.choices(words, k=random.randint(1, 40))) + random.choice([". ", "! ", "\n"]) for _ in range(60)]
    rows = [(n, "".join(random.choices(sentences, k=random.randint(0, 14)))) for n in range(80)]
    rows += [(80, "ha " * 100), (81, "One two three four five six. Seven eight nine ten eleven twelve. " * 10), (82, None), (83, "")]
    first, gone = {}, {}
    for doc_id, text in rows:
        lengths = np.array([len(sentence.split()) for sentence in passage_dedup.split_sentences(text)], dtype=np.int64)
        own = (text or "").split()
        hashed = np.array([passage_dedup.WordHashes()[word.strip(".!").lower()] for word in own], dtype=np.uint64)
        starts = passage_dedup.sentence_starts(hashed, lengths).tolist() if own else []
        gone[doc_id] = [False] * len(own)
        on = {(start, next((e for e in starts[place + 2:] if e - start >= 20), None)) for place, start in enumerate(starts)}
        back = {(next((s for s in starts[:max(0, place - 1)][::-1] if end - s >= 20), None), end) for place, end in enumerate(starts)}
        for start, end in sorted(run for run in on | back if None not in run):
            run = tuple(word.strip(".!").lower() for word in own[start:end])
            where, begin, until = first.setdefault(run, (doc_id, start, end))
            if (where, begin) != (doc_id, start):
                for n in range(max(start, until) if where == doc_id else start, end):
                    gone[doc_id][n] = True
    out = passage_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["text"] or "").split() for r in out} == {
        doc_id: [word for word, out in zip((text or "").split(), gone[doc_id]) if not out] for doc_id, text in rows}
    kept = {r["doc_id"]: r["text"] for r in out}
    assert len(kept[80].split()) == 20 and kept[81] == "One two three four five six. Seven eight nine ten eleven twelve. " * 2
    assert kept[82] is None and kept[83] == ""


def test_passages_of_texts_that_share_an_id(spark):
    """Words made up for the test; only the second text of document 2 repeats something."""
    passage, other = (" ".join(f"{start}{n}" for n in range(50)) + "." for start in ("word", "other"))
    rows = [(1, passage), (2, other), (2, f"{passage} The end.")]
    out = passage_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r["doc_id"], r["text"]) for r in out.collect()) == [(1, passage), (2, "The end."), (2, other)]


@pytest.mark.parametrize("block_rows", [8192, 3])
def test_bytes_in_repeated_strings(spark, monkeypatch, block_rows):
    monkeypatch.setattr(suffix_dedup, "BLOCK_ROWS", block_rows)
    random.seed(5)
    parts = ["".join(random.choices("abc ", k=random.randint(10, 60))) for _ in range(30)]
    rows = [(n, "".join(random.choices(parts, k=random.randint(0, 12)))) for n in range(150)]
    rows += [(150, None), (151, "a" * 300), (152, "é" * 100), (153, rows[3][1]), (153, rows[3][1])]
    length, starts = 40, defaultdict(list)
    texts = [(text or "").encode() for _, text in rows]
    for number, text in enumerate(texts):
        for at in range(len(text) - length + 1):
            starts[text[at:at + length]].append((number, at))
    gone = [np.zeros(len(text), dtype=bool) for text in texts]
    for places in starts.values():
        for number, at in places if len(places) > 1 else ():
            gone[number][at:at + length] = True
    expected = sorted((doc_id, len(text), int(out.sum()), int((np.diff(out.astype(int), prepend=0) == 1).sum()),
                       bytes(np.frombuffer(text, np.uint8)[~out])) for (doc_id, _), text, out in zip(rows, texts, gone))
    found = suffix_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), length, 16).collect()
    assert sorted((*r[:4], bytes(r[4])) for r in found) == expected


def test_repeat_groups_hold_all_occurrences():
    suffixes, prefixes = [b"abcd", b"abce", b"abcf", b"xyz"], [b"12", b"12", b"34", b"12"]
    assert list(suffix_dedup.repeat_groups(suffixes, prefixes, 5)) == [(3, [0, 1])]
    assert list(suffix_dedup.repeat_groups(suffixes, prefixes, 3)) == [(3, [0, 1, 2])]


def test_archives_round_trip(spark, tmp_path):
    """Pages made up for the test; one payload looks like archive records itself."""
    page = "<p>é</p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 50
    rows = [(1, "http://a/1", page), (2, "http://a/2 x\n", page), (3, None, page), (4, "http://a/4", "short"),
            (5, "http://a/5", "short"), (6, "http://a/6", None), (7, "http://a/7", ""), (8, "http://a/8", page + " ")]
    pages = spark.createDataFrame([(*row, 0) for row in rows], "page_id long, url string, html string, digest int")
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    web_archives.write_archives(web_archives.resolve_revisits(web_archives.page_records(pages)), first, archive_bytes=6000)
    records = web_archives.read_archives(spark, first)
    got = {r["id"]: (r["record_type"], r["refers_to"], r["payload_bytes"], r["digest"]) for r in records.collect()}
    assert got == {n: ("revisit" if n < 3 else "response", 3 if n < 3 else None, len((html or "").encode()),
                       hashlib.sha1((html or "").encode()).hexdigest()) for n, _, html in rows}
    payloads = {r["id"]: r["payload"] for r in records.collect()}
    assert all(payloads[n] == (html or "").encode() for n, _, html in rows if n > 2)
    # Archives of two crawls merge: revisits find the response again.
    later = web_archives.page_records(pages.where("page_id = 3").withColumn("page_id", F.lit(9).cast("long")))
    both = records.unionByName(later, allowMissingColumns=True)
    web_archives.write_archives(web_archives.resolve_revisits(both), second)
    merged = {r["id"]: r["refers_to"] for r in web_archives.read_archives(spark, second).collect()}
    assert merged == {1: 9, 2: 9, 3: 9, 4: None, 5: None, 6: None, 7: None, 8: None, 9: None}


def test_archives_of_random_pages_have_bounded_files(spark, tmp_path):
    """Pages made up for the test: many share a payload, ids and urls miss or repeat, some pages are very long."""
    random.seed(12)
    bodies = ["", "x" * 999, "x" * 1000, "é" * 500, "long " * 600_000, "other " * 400_000]
    bodies += ["".join(random.choices("ab <>\r\n", k=random.randint(0, 3000))) for _ in range(20)]
    rows = [(n, random.choice(["http://a/1", "http://b/é", None]), random.choice([*bodies, None])) for n in range(300)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    path, limit = str(tmp_path / "archives"), 50_000
    web_archives.write_archives(web_archives.resolve_revisits(web_archives.page_records(pages)), path, limit)
    payloads = {n: (html or "").encode() for n, _, html in rows}
    newest = {payload: n for n, payload in payloads.items() if len(payload) >= 1000}  # ids ascend, the largest stays
    expected = {}
    for n, url, _ in rows:
        response = newest.get(payloads[n], n)
        expected[n] = (url, len(payloads[n]), hashlib.sha1(payloads[n]).hexdigest(),
                       *(("response", None, payloads[n]) if response == n else ("revisit", response, None)))
    found = web_archives.read_archives(spark, path).collect()
    assert len(found) == len(rows)
    assert {r["id"]: (r["url"], r["payload_bytes"], r["digest"], r["record_type"], r["refers_to"],
                      r["payload"] if r["payload"] is None else bytes(r["payload"])) for r in found} == expected
    files = [file.read_bytes() for file in (tmp_path / "archives").glob("part-*")]
    assert all(len(file) <= limit or len(list(web_archives._parse(file))) == 1 for file in files)
    assert len(files) < 40  # short records share files
    nothing = web_archives.resolve_revisits(web_archives.page_records(pages.limit(0)))
    web_archives.write_archives(nothing, str(tmp_path / "empty"))
    assert web_archives.read_archives(spark, str(tmp_path / "empty")).count() == 0
