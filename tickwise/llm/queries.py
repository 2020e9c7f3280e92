"""The operators applied to a folder of tables, each read as ``<name>.parquet``.

Tokenizer files come from the folder that the environment variable
TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.curve_search import curve_neighbours
from tickwise.llm.encoding import tokenizer_path
from tickwise.llm.exact_search import exact_top_k
from tickwise.llm.host_reputation import judge_urls, url_host
from tickwise.llm.mixing import mix_sources
from tickwise.llm.ngram_join import ngram_jaccard_join
from tickwise.llm.packing import pack_documents
from tickwise.llm.phrase_mining import mine_phrases
from tickwise.llm.piece_counts import count_pieces
from tickwise.llm.quality import fit_classifier, score_quality
from tickwise.llm.ranked_search import ranked_search
from tickwise.llm.signature_join import signature_near_copies
from tickwise.llm.token_files import read_token_files, write_token_files
from tickwise.llm.vector_groups import finite
from tickwise.session import new_run_dir

#: A document counts as good from this score on.
GOOD = 0.7
#: Every fourth document, by a checksum of its id, is held out of training.
HELD_OUT = "crc32(cast(doc_id AS string)) % 4 = 2"
#: What HTML text writes for a character, the ampersand first.
HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of at most 1024 tokens."""
    pieces = pack_documents(_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every use of a document in a mix that repeats no source more than twice."""
    mixed = mix_sources(_table(spark, folder, "documents"), repeats=2.0)
    return mixed.select("doc_id", "source", "mix_pass", "mix_position")


def piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Unigram pieces of every document."""
    return count_pieces(_table(spark, folder, "documents"), tokenizer_path("piece_bpe_32k.model"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as read back from the token files written for them."""
    target = new_run_dir(spark, "token-files")
    write_token_files(_table(spark, folder, "documents"), target, tokenizer_path("word_bpe_49k.json"), end_id=1)
    return read_token_files(spark, target).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from labelled ones that are not held out."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    classifier = fit_classifier(documents, _table(spark, folder, "labels").where(f"NOT {HELD_OUT}"))
    return score_quality(documents, classifier).select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= GOOD).cast("int").alias("predicted")
    )


def page_title(text: Column) -> Column:
    """The title of an article's page: its first line, escaped for HTML, cut to 60 characters."""
    title = F.substring(F.substring_index(text, "\n", 1), 1, 60)
    for character, entity in HTML_ENTITIES.items():
        title = F.replace(title, F.lit(character), F.lit(entity))
    return F.substring(title, 1, 60)


def page_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id, url, host, bad`` for pages whose article is a labelled document: bad if junk or toxic.

    Pages and articles meet by `page_title`.  A title whose articles have
    different outcomes tells nothing about its pages.
    """
    labels = _table(spark, folder, "labels").select("doc_id", F.expr("int(coalesce(quality = 0, false) OR coalesce(toxic = 1, false))").alias("bad"))
    heads = _table(spark, folder, "documents").select("doc_id", page_title(F.col("text")).alias("title")).where("title <> ''")
    known = heads.join(labels, "doc_id").groupBy("title").agg(F.max("bad").alias("bad"), F.min("bad").alias("least")).where("bad = least")
    pages = _table(spark, folder, "pages").select("page_id", "url", url_host(F.col("url")).alias("host"), F.regexp_extract("html", "<title>([^<]*)</title>", 1).alias("title"))
    return pages.join(known, "title").select("page_id", "url", "host", "bad")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule and verdict for every page's url."""
    return judge_urls(_table(spark, folder, "pages"), page_outcomes(spark, folder), URL_RULES)


def largest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every 50th vector the 5 others of largest inner product, components as 256ths."""
    vectors = _table(spark, folder, "embeddings").where(finite("embedding"))
    vectors = vectors.selectExpr("vec_id", "transform(embedding, x -> floor(256 * double(x))) AS vector")
    return exact_top_k(vectors, vectors.where("vec_id % 50 = 0"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every 50th vector the 5 nearest others that the curves find."""
    vectors = _table(spark, folder, "embeddings").where(f"{finite('embedding')} AND exists(embedding, x -> x <> 0)")
    return curve_neighbours(vectors.selectExpr("vec_id", "embedding AS vector"), "vec_id % 50 = 0")


def ngram_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return ngram_jaccard_join(_table(spark, folder, "documents"), width=4, percent=85)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language."""
    return mine_phrases(_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles, and which of each stays."""
    return signature_near_copies(_table(spark, folder, "documents"), width=5, percent=85)


def item_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
