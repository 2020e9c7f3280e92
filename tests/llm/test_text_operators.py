"""Operators on texts against brute force, exact round trips and held-out rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from tickwise.llm import cluster_links
from tickwise.llm.encoding import TextEncoder, tokenizer_path
from tickwise.llm.ngram_join import ngram_jaccard_join
from tickwise.llm.packing import pack_documents
from tickwise.llm.piece_counts import PieceCounter, count_pieces, read_vocabulary
from tickwise.llm.quality import fit_classifier, score_quality
from tickwise.llm.token_files import read_token_files, write_token_files

ODD_TEXTS = [None, "", " ", "a", "a  b \n c", "x" * 5000, "日本 語。", "it's ½   é é", "end.\nNext line. " * 400, "end.\nNext line. " * 400]
SCHEMA = "doc_id long, text string, length int"


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, x, -1) for i, x in enumerate(ODD_TEXTS)] + [(3, "a", -1), (None, "no id", -1)]
    return spark.createDataFrame(rows, SCHEMA)


def documents(spark, data_dir, folder="odd"):
    return spark.read.parquet(f"{data_dir}/{folder}/documents.parquet")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_tokenizers_library(spark, data_dir, name):
    exact = Tokenizer.from_file(tokenizer_path(name))
    exact.encode_special_tokens = True
    encode = TextEncoder(tokenizer_path(name))
    texts = [r.text for r in documents(spark, data_dir).limit(200).collect()] + ODD_TEXTS + ["<|endoftext|> ΑΣ Σ", "\x1c a\x85b", "'S 'll don'T"]
    for text in texts:
        assert encode.ids(text).tolist() == exact.encode(text or "", add_special_tokens=False).ids


def test_packing_loses_and_wastes_nothing(spark, data_dir, odd):
    path = tokenizer_path("byte_bpe_50k.json")
    encode = TextEncoder(path)
    table = documents(spark, data_dir).select("doc_id", "text").union(odd.where("doc_id <> 3").selectExpr("doc_id + 1000000", "text"))
    pieces = pack_documents(table, path).toPandas().sort_values(["doc_id", "start"])
    texts = {r.doc_id: r.text for r in table.collect()}
    assert set(pieces.doc_id) == set(texts)
    for doc, own in pieces.groupby("doc_id"):
        whole = np.append(encode.ids(texts[doc]), np.uint32(0)).astype("<u4").tobytes()
        assert b"".join(own.ids) == whole
        assert (own.start == own.length.cumsum() - own.length).all() and (own.doc_tokens == len(whole) // 4).all()
    sequences = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    sizes = sequences.length.sum()
    assert sizes.max() <= 1024
    for _, own in sequences:
        assert (own.offset == own.length.cumsum() - own.length).all()
    padding = np.where(sizes & (sizes - 1) == 0, 0, 1024 - sizes).sum()
    assert padding < 0.02 * sizes.sum()


def test_token_files_round_trip(spark, data_dir, scratch, odd):
    path = tokenizer_path("word_bpe_49k.json")
    encode = TextEncoder(path)
    for number, table in enumerate((documents(spark, data_dir).select("doc_id", "text"), odd, odd.limit(0))):
        folder = f"file://{scratch}/token-files-{number}"
        write_token_files(table, folder, path, end_id=1)
        found = read_token_files(spark, folder).orderBy("start").collect()
        assert len(found) == table.count()
        assert [r.doc_id for r in found] == sorted(r.doc_id for r in found)
        texts = {r.doc_id: r.text for r in table.collect()}
        start = 0
        for r in found:
            assert r.start == start
            start += r.n_tokens
            assert np.frombuffer(r.ids, "<u4").tolist() == [*encode.ids(texts[r.doc_id if r.doc_id >= 0 else None]).tolist(), 1]


def test_piece_counts_equal_a_unigram_tokenizer(spark, data_dir, odd):
    vocabulary = read_vocabulary(tokenizer_path("piece_bpe_32k.model"))
    tied = [("▁", -1.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("▁a", -2.0), ("ba", -2.0), ("aba", -3.0)]
    for pieces in (vocabulary, tied):
        exact = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces], unk_id=0, byte_fallback=False))
        exact.pre_tokenizer = pre_tokenizers.Metaspace()
        counter = PieceCounter([("\x00unknown", 0.0), *pieces])
        texts = [r.text for r in documents(spark, data_dir).limit(60).collect()] + ODD_TEXTS + ["abab baab xyx ab", " a", "a▁b"]
        for text in texts:
            assert counter.total(text) == len(exact.encode(text or "").ids), text
    found = count_pieces(odd, tokenizer_path("piece_bpe_32k.model"))
    assert found.count() == odd.count() and found.where("doc_id = 0").first().n_pieces == 0


def test_quality_on_held_out_documents(spark, data_dir, odd):
    table = documents(spark, data_dir, "sf0.01")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    classifier = fit_classifier(table, labels.where(~held))
    found = score_quality(table, classifier).join(labels.where(held), "doc_id").toPandas()
    assert ((found.quality_score >= 0.7) == (found.quality == 1)).mean() > 0.97
    scores = score_quality(odd.withColumn("Quality_Score", F.lit(5)), classifier)
    assert scores.columns == ["doc_id", "text", "length", "quality_score"]
    assert scores.where("quality_score between 0 and 1").count() == odd.count()
    assert score_quality(odd.limit(0), classifier).count() == 0


def brute_force_groups(rows, width, percent):
    sets, root = [], {i: i for i, _ in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for doc, text in rows:
        words = (text or "").encode().lower().split()
        sets.append((doc, {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()))
    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {doc: (len(found), find(doc)) for doc, found in sets}


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80), (1, 50)])
def test_ngram_join_finds_every_link(spark, width, percent):
    # Made-up texts: edited copies of every length around the size boundaries, and shared passages.
    draw = np.random.default_rng(width)
    words = np.array([f"w{i}" for i in range(300)])
    shared = " ".join(draw.choice(words, 30))
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "Two WORDS"), (4, "two\x0bwords")]
    for size in [*range(1, 40), 80, 200]:
        base = draw.choice(words, size)
        for edits in range(4):
            copy = base.copy()
            copy[draw.integers(0, size, edits)] = draw.choice(words, edits)
            rows.append((len(rows), " ".join(copy) + (f" {shared}" if edits == 3 else "")))
    found = ngram_jaccard_join(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force_groups(rows, width, percent)


def test_ngram_join_odd_tables(spark, odd):
    found = ngram_jaccard_join(odd)
    assert found.count() == odd.count()
    assert {r.component_id for r in found.where("doc_id in (8, 9)").collect()} == {8}
    assert ngram_jaccard_join(odd.limit(0)).count() == 0


def test_empty_texts_under_repeated_ids_link_nothing(spark):
    near = [f"a{i}" for i in range(60)]
    changed = near[:30] + ["x"] + near[31:]  # one word of 60 changes 5 of 56 shingles
    other = [f"b{i}" for i in range(60)]
    rows = [(1, " ".join(near)), (1, ""), (2, " ".join(changed)), (2, ""), (3, " ".join(other)), (3, "")]
    found = ngram_jaccard_join(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(1, 1), (2, 1), (3, 3)} and len(found) == 6


def test_work_on_many_short_copies_is_cut_up_and_grows_with_their_number(spark, monkeypatch):
    sizes, compared = [], cluster_links._compared

    def measured(rows, linked):
        met = rows.select("cluster", F.explode("seats").alias("seat")).groupBy("cluster", "seat.i", "seat.j").count()
        sizes.append(met.agg(F.max("count"), F.sum("count")).first())
        return compared(rows, linked)

    monkeypatch.setattr(cluster_links, "_compared", measured)
    notice = " ".join(f"w{i}" for i in range(16))  # made-up notices that differ in their last word
    rows = spark.range(5000).selectExpr("id AS doc_id", f"concat('{notice} n', id) AS text")
    found = ngram_jaccard_join(rows)
    assert found.where("component_id = 0").count() == 5000
    largest, total = ([x[k] or 0 for x in sizes] for k in (0, 1))
    assert 0 < max(largest) < 1.1 * cluster_links.TASK_SETS
    assert max(total) < 1.1 * 5000
