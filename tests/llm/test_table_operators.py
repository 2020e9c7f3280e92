"""Vector search, mixing, URL rules and archive fixity against brute force and hand-made cases."""

import numpy as np
import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from tickwise.llm.components import connected_components
from tickwise.llm.curve_search import curve_neighbours, hilbert_keys
from tickwise.llm.exact_search import exact_top_k
from tickwise.llm.fixity import audit_replicas, write_archive
from tickwise.llm.host_reputation import judge_urls
from tickwise.llm.mixing import mix_sources
from tickwise.llm.vector_groups import finite


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, x) for x in range(101, 140)] + [(7, 7), (50, 51), (51, 50)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 21)}, **{i: 100 for i in range(101, 140)}, 51: 50}


def test_hilbert_curve_visits_neighbours():
    grid = np.stack(np.meshgrid(*[range(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    path = grid[np.argsort(hilbert_keys(grid, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_exact_search_with_ties_and_large_values(spark):
    draw = np.random.default_rng(5)
    rows = [(i, [int(x) for x in draw.integers(-4, 5, 6)]) for i in range(300)]
    rows += [(300, [2**40] * 6), (301, [2**40] * 6), (302, [1, 2])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = exact_top_k(table, table.where("vec_id % 50 = 0"), 5).collect()
    expected = []
    for own, query in rows[::50]:
        scores = [(max(-(2**63), min(2**63 - 1, sum(a * b for a, b in zip(query, x)))), i) for i, x in rows if i != own and len(x) == len(query)]
        best = sorted(scores, key=lambda x: (-x[0], x[1]))[:5]
        expected += [(own, k + 1, i, score) for k, (score, i) in enumerate(best)]
    assert sorted(tuple(r) for r in found) == sorted(expected)
    assert exact_top_k(table.limit(0), table.limit(0)).count() == 0


def test_curves_find_nine_in_ten(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet").where(finite("embedding")).selectExpr("vec_id", "embedding AS vector")
    rows = table.toPandas()
    unit = np.stack(rows.vector).astype("f8")
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    ids = rows.vec_id.to_numpy()
    found = curve_neighbours(table, "vec_id % 50 = 0").toPandas()
    hits = []
    for own, part in found.groupby("query_id"):
        near = unit @ unit[ids == own][0]
        near[ids == own] = -9
        hits.append(len(set(part.vec_id) & set(ids[np.argsort(-near)[:5]])) / 5)
        assert np.allclose(part.sort_values("rank").score, [near[ids == x][0] for x in part.sort_values("rank").vec_id])
    assert np.mean(hits) >= 0.9
    same = spark.range(40).selectExpr("id AS vec_id", "array(1.0, 2.0) AS vector")  # equal vectors: the smallest ids win
    assert [r.vec_id for r in curve_neighbours(same, "vec_id = 0").orderBy("rank").collect()] == [1, 2, 3, 4, 5]
    assert curve_neighbours(same.limit(0), "true").count() == 0


def test_mix_reaches_its_targets(spark):
    sizes = {"a": 600, "b": 100, None: 50}
    rows = [(i, source, "w " * 9, 0) for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string, MIX_PASS int")
    uses = {r.source: (r.n, r.docs) for r in mix_sources(table, repeats=3.0).groupBy("source").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("docs")).collect()}
    assert {s: docs for s, (_, docs) in uses.items()} == sizes  # nothing is lost
    assert uses["a"][0] == 600 and uses[None][0] == pytest.approx(150, abs=3)
    mixed = mix_sources(table, entropy=1.0, budget=20_000.0).groupBy("source").count().toPandas()["count"]
    share = mixed / mixed.sum()
    assert -(share * np.log(share)).sum() == pytest.approx(1.0, abs=0.01)
    assert 10 * mixed.sum() == pytest.approx(20_000, rel=0.02)
    assert mix_sources(table.limit(0), repeats=2.0).count() == 0


def test_urls_by_rule_and_reputation(spark):
    urls = {
        "http://a.example.net/en/1": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://a.example.net/de?x": ("a.example.net", "/de", "net/", "block"),
        "HTTP://Bad.Example.ORG?q=/fr/": ("bad.example.org", "", None, "block"),
        "http://good.example.org#/fr/": ("good.example.org", "", None, "allow"),
        "http://new.org/x": ("new.org", "/x", None, "allow"),
        "http://notexample.net": ("notexample.net", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = [("bad.example.org", 1)] * 60 + [("good.example.org", 0)] * 200 + [("other.org", 0)] * 90 + [(None, 1), ("x.org", None)]
    known = spark.createDataFrame(outcomes, "host string, bad int")
    rules = [("net/", "block"), ("example.net/en/", "allow")]
    found = judge_urls(pages, known, rules).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == list(urls.values())
    assert judge_urls(pages, known.limit(0)).where("verdict = 'allow'").count() == len(urls)


def test_fixity_finds_the_damaged_records(spark, scratch):
    first, second = (f"file://{scratch}/archive-{x}" for x in "ab")
    rows = [(i, f"http://x/{i}", None if i % 50 == 7 else "body " * (i % 30)) for i in range(2000)]
    index = write_archive(spark.createDataFrame(rows, "record_id long, uri string, body string").repartition(2), first)
    (store, source), (_, target) = fs.FileSystem.from_uri(first), fs.FileSystem.from_uri(second)
    store.create_dir(target)
    fs.copy_files(source, target, store, store)
    assert audit_replicas(index, first, second).count() == 0
    damaged = index.where("record_id in (3, 1999)").collect()
    for r in damaged:  # one flipped byte each, made for this test
        with open(f"{target}/{r.file}", "r+b") as file:
            file.seek(r.offset + r.length - 1)
            last = file.read(1)[0]
            file.seek(r.offset + r.length - 1)
            file.write(bytes([last ^ 1]))
    found = audit_replicas(index, first, second).collect()
    assert {r.record_id for r in found} == {3, 1999}
    assert all(r.first_hash != r.second_hash for r in found)
