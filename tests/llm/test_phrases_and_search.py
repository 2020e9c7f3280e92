"""Phrase mining, near copies and ranked search against brute force."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tickwise.llm import cluster_links, phrase_mining, ranked_search as search, signature_join
from tickwise.llm.cluster_links import links_in_clusters
from tickwise.llm.components import connected_components
from tickwise.llm.phrase_mining import mine_phrases
from tickwise.llm.ranked_search import ranked_search
from tickwise.llm.signature_join import signature_near_copies

ODD_TEXTS = [None, "", " \t", "...", "a", "A a, a\va", "é日本 語。É", "x" * 5000, "new york city. " * 300, "new york city. " * 300]


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def documents(spark, data_dir):
    odd = spark.createDataFrame([(10**7 + i, x, None, "x") for i, x in enumerate([*ODD_TEXTS, "a b"])], "doc_id long, text string, lang string, word string")
    return {
        "odd": spark.read.parquet(f"{data_dir}/odd/documents.parquet").selectExpr("doc_id", "text", "lang", "'x' AS word").union(odd).cache(),
        "sf0.001": spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").selectExpr("doc_id", "text", "lang", "'x' AS word").cache(),
        "empty": odd.limit(0),
    }


def phrases(rows, least, best):
    totals, counts = Counter(), defaultdict(Counter)
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered(text)):
            words = [x for x in re.split("[ \t]+", piece) if x]
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, own in counts.items():
        ranked, holding = [], Counter()
        for phrase, a in own.items():
            if len(phrase) == 3 and a >= least:
                for part in (phrase[:2], phrase[1:]):
                    holding[part] = max(holding[part], a)
        for phrase, a in own.items():
            covered = len(phrase) == 2 and 100 * holding[phrase] >= 50 * a
            if a < least or len(phrase) == 1 or covered:
                continue
            score, _, left, right = min((10**6 * a * a // (own[phrase[:k]] * own[phrase[k:]]), k, own[phrase[:k]], own[phrase[k:]]) for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), left, right))
        found += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:best])]
    return found


@pytest.mark.parametrize("table", ["odd", "sf0.001", "empty"])
def test_phrases_equal_a_plain_count(documents, table):
    rows = [(r.text, r.lang) for r in documents[table].collect()]
    got = [tuple(r) for r in mine_phrases(documents[table], best=50).collect()]
    assert sorted(got) == sorted(phrases(rows, 10, 50))


def test_phrases_do_not_depend_on_the_sample(documents, monkeypatch):
    monkeypatch.setattr(phrase_mining, "SAMPLE_LEAST", 10**9)  # the sample proposes nothing
    rows = [(r.text, r.lang) for r in documents["odd"].collect()]
    assert sorted(tuple(r) for r in mine_phrases(documents["odd"], best=50).collect()) == sorted(phrases(rows, 10, 50))


def best_documents(rows, items, count):
    term = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
    held = [(i, Counter(term.findall(lowered(text)))) for i, text in rows]
    documents, length = sum(1 for _, x in held if x), sum(x.total() for _, x in held)
    holders = Counter(t for _, x in held for t in x)
    for item, text in items:
        asked = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[t] + 1))) for t in set(term.findall(lowered(text)))}
        ranked = []
        for i, x in held:
            damping = 50 + 50 * x.total() * documents // max(length, 1)
            score = sum(w * (10**9 * x[t] // (1000 * x[t] + 20 * damping)) for t, w in asked.items() if t in x)
            if score > 0:
                ranked.append((-score, i))
        yield from ((item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(ranked)[:count]))


@pytest.mark.parametrize("table", ["odd", "sf0.001", "empty"])
@pytest.mark.parametrize("window", [16, search.WINDOW])
def test_search_equals_scoring_all(spark, data_dir, documents, table, window, monkeypatch):
    monkeypatch.setattr(search, "WINDOW", window)
    monkeypatch.setattr(search, "QUERY_BLOCK", 30)
    items = spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet").union(spark.createDataFrame([(900, None), (901, "A b 語")], "item_id long, text string"))
    rows = [(r.doc_id, r.text) for r in documents[table].collect()]
    got = ranked_search(documents[table], items, count=7).collect()
    assert sorted(tuple(r) for r in got) == sorted(best_documents(rows, [tuple(r) for r in items.collect()], 7))


def test_a_window_skips_what_cannot_win():
    rng = np.random.default_rng(1)
    for _ in range(200):
        lists = []
        for size in rng.integers(1, 64, 6):
            docs = np.sort(rng.choice(64, size, replace=False))
            gains = rng.integers(1, 100, size)
            lists.append((int(gains.max()), docs, gains))
        total = np.zeros(64, dtype=np.int64)
        for _, docs, gains in lists:
            total[docs] += gains
        least = int(rng.integers(1, 300))
        found, scores = search.search_window(lists, 64, least)
        assert found.tolist() == np.flatnonzero(total >= least).tolist() and (scores == total[found]).all()


def groups(rows, width, percent):
    sets = {}
    for i, text in rows:
        words = [x for x in re.split("[ \t\n\x0b\x0c\r]+", lowered(text)) if x]
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for i in ids:
        for j in ids:
            if i < j and (both := len(sets[i] & sets[j])) and 100 * both >= percent * len(sets[i] | sets[j]):
                a, b = top(i), top(j)
                root[max(a, b)] = min(a, b)
    return {(i, len(x), top(i), top(i) == i) for i, x in sets.items()}


@pytest.mark.parametrize("table", ["odd", "sf0.001", "empty"])
def test_near_copies_equal_comparing_all(documents, table):
    rows = [(r.doc_id, r.text) for r in documents[table].collect()]
    got = signature_near_copies(documents[table], 5, 85).collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == groups(rows, 5, 85)


def test_large_groups_are_cut_without_losing_links(spark, monkeypatch):
    # Made-up notices: 300 that differ in one word, 60 in eight words, and 40 that only quote them.
    monkeypatch.setattr(cluster_links, "TASK_SETS", 25)
    monkeypatch.setattr(signature_join, "TASK_SIGNATURES", 30)
    common = [f"w{k}" for k in range(90)]
    texts = [" ".join([*common, f"end{i}"]) for i in range(300)]
    texts += [" ".join([*common[:82], *[f"v{i // 2}x{k}" for k in range(8)]]) for i in range(60)]
    texts += [" ".join([*common[:60], *[f"u{i}x{k}" for k in range(30)]]) for i in range(40)]
    rows = list(enumerate(texts))
    got = signature_near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 5, 85).collect()
    assert {tuple(r) for r in got} == groups(rows, 5, 85)


def test_cluster_links_connect_like_all_pairs(spark):
    from pyspark.sql import functions as F

    members = spark.range(400).selectExpr("id % 2 AS cluster", "id AS doc_id", "0.02D AS share")

    def near(left, right):  # even and odd numbers, linked at a distance of 2 but for every 50th gap
        one, two = left.to_numpy()[:, None], right.to_numpy()[None, :]
        return (abs(one - two) == 2) & (np.minimum(one, two) % 100 > 1)

    edges = links_in_clusters(members, lambda rows: rows.withColumn("content", F.col("doc_id")), near)
    root = {r.node: r.root for r in connected_components(edges).collect()}
    for i in range(400):
        start = i
        while start >= 2 and (start - 2) % 100 > 1:
            start -= 2
        assert root.get(i, i) == start


def test_rows_without_an_id_or_with_the_same(spark):
    rows = [(1, "a b c"), (1, "d e f"), (2, "d e f"), (None, "a b c"), (3, "A  b c")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in signature_near_copies(table).collect())
    assert got == [(0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False), (3, 1, False)]
    items = spark.createDataFrame([(1, "a"), (1, "d"), (None, "a")], "item_id long, text string")
    assert [(r.item_id, r.rank) for r in ranked_search(table, items).collect()] == [(1, k) for k in range(1, 6)]
