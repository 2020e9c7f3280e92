"""Headline sentiment with a lexicon, and learning a lexicon from scored news.

The score of a title: lower-case it, read the typographic apostrophe as ``'``,
and split it into tokens, the maximal runs of Unicode letters, marks, digits
and apostrophes.  A token equal to a lexicon term is a *hit* with that term's
polarity, unless the term is a negator.  A hit directly after a negator token
counts ``-0.5`` times its polarity.  The score is the mean of the hit values
clamped to [-1, 1]; no hits, or a NULL or empty title, score 0.0.

Each distinct title is scored once, by joining its tokens to the lexicon, so
the lexicon may have any size; Spark broadcasts a small one.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.numeric import clamp
from tickwise.functions.text import tokenize

NEGATED_WEIGHT = -0.5


class Lexicon:
    """Polarities and negators of a lexicon table (``term, polarity, is_negator``).

    Terms are compared lower-cased.  Terms that are then equal count once: as
    a negator if any of them is one, else with their mean polarity.  Negators
    never score, and a non-negator without polarity is ignored.
    """

    def __init__(self, table: DataFrame):
        self.table = (
            table.where(F.col("term").isNotNull())
            .groupBy(F.lower("term").alias("term"))
            .agg(
                F.avg(F.col("polarity").cast("double")).alias("polarity"),
                F.bool_or(F.coalesce("is_negator", F.lit(False))).alias("is_negator"),
            )
        )

    @property
    def scored(self) -> DataFrame:
        """``term, polarity`` of the terms that score."""
        return self.table.where(~F.col("is_negator") & F.col("polarity").isNotNull()).select("term", "polarity")

    @property
    def negators(self) -> DataFrame:
        """``term`` of the negators."""
        return self.table.where("is_negator").select("term")


def score_headlines(
    news: DataFrame,
    lexicon: Lexicon,
    title_col: str = "title",
    out_col: str = "sentiment_polarity",
) -> DataFrame:
    """``news`` with ``out_col`` set to the lexicon score of ``title_col``."""
    titles = news.select(F.col(title_col).alias("_title")).where("_title <> ''").distinct()
    tokens = titles.withColumn("_tokens", tokenize("_title"))
    with_previous = F.transform(
        "_tokens", lambda token, i: F.struct(token.alias("term"), F.get(F.col("_tokens"), i - 1).alias("previous"))
    )
    negators = lexicon.negators.select(F.col("term").alias("previous"), F.lit(NEGATED_WEIGHT).alias("factor"))
    hits = (
        tokens.select("_title", F.inline(with_previous))
        .join(lexicon.scored, "term")
        .join(negators, "previous", "left")
        .withColumn("value", F.col("polarity") * F.coalesce("factor", F.lit(1.0)))
    )
    scores = hits.groupBy("_title").agg(clamp(F.avg("value"), -1.0, 1.0).alias("_score"))
    scored = news.join(scores, F.col(title_col) == F.col("_title"), "left")
    return scored.withColumn(out_col, F.coalesce("_score", F.lit(0.0))).drop("_title", "_score")


def score_with(
    news: DataFrame,
    scorer: Callable[[pd.Series], pd.Series],
    title_col: str = "title",
    out_col: str = "sentiment_polarity",
) -> DataFrame:
    """Score titles with a caller's own vectorised scorer.

    ``scorer`` takes a pandas Series of titles (None for NULL) and returns a
    Series of floats; it runs on executors over Arrow batches.  NULL or empty
    titles score 0.0 without calling it, and results are clamped to [-1, 1].
    Prefer :func:`score_headlines` when a lexicon expresses the rule: it stays
    in the JVM.
    """

    @F.pandas_udf("double")
    def _score(titles: pd.Series) -> pd.Series:
        return pd.Series(scorer(titles), index=titles.index, dtype="float64")

    title = F.col(title_col)
    raw = F.when(title.isNull() | (title == ""), F.lit(0.0)).otherwise(_score(title))
    return news.withColumn(out_col, F.coalesce(clamp(raw, -1.0, 1.0), F.lit(0.0)))


def fit_lexicon(
    headlines: DataFrame,
    lexicon: Lexicon,
    score_col: str = "sentiment_polarity",
    min_support: int = 5,
    min_shift: float = 0.2,
    iterations: int = 6,
    step: float = 0.7,
) -> DataFrame:
    """Learn term polarities so that lexicon scoring reproduces existing scores.

    Each distinct (title, score) headline counts once, so a headline seen in
    many polls does not outweigh the rest.  The vocabulary is the lexicon's
    scored terms plus every token found in at least ``min_support`` headlines
    whose mean score differs from the overall mean by ``min_shift`` or more.
    Starting from the lexicon's polarities (new tokens from their mean
    score), each iteration scores every headline with the current weights
    under the scoring rule (mean of hits, ``-0.5`` after a negator) and moves
    each weight against the mean error of the headlines it occurs in, damped
    by ``step``.  That move is linear in the weights, so the headlines are
    summed up once, as the pull of each term on the terms it shares headlines
    with, and the iterations run on those sums alone.  Negators stay negators.
    Returns ``term, polarity, is_negator, support`` in the lexicon's own layout.
    """
    pairs = (
        headlines.select("title", F.col(score_col).cast("double").alias("y"))
        .where(F.col("title").isNotNull() & F.col("y").isNotNull() & ~F.isnan("y"))
        .dropDuplicates(["title", "y"])
        .withColumn("headline", F.xxhash64("title", "y"))
    )
    negators = lexicon.negators.withColumn("negator", F.lit(True))
    order = Window.partitionBy("headline").orderBy("pos")
    tokens = (
        pairs.select("headline", "y", F.posexplode(tokenize("title")).alias("pos", "term"))
        .join(negators, on="term", how="left")
        .withColumn("after_negator", F.coalesce(F.lag("negator").over(order), F.lit(False)))
        .where(F.col("negator").isNull())
        .drop("negator")
        .checkpoint()
    )

    support = tokens.groupBy("term").agg(
        F.count_distinct("headline").alias("support"), F.avg("y").alias("mean")
    )
    overall = pairs.agg(F.avg("y")).first()[0] or 0.0
    known = lexicon.scored.withColumnRenamed("polarity", "w")
    candidates = support.where(
        (F.col("support") >= min_support) & (F.abs(F.col("mean") - F.lit(overall)) >= min_shift)
    ).select("term", F.col("mean").alias("w"))
    weights = known.unionByName(candidates.join(known, on="term", how="left_anti")).checkpoint()

    # Each term of a headline once, with the sums its hits there contribute.
    factor = F.when(F.col("after_negator"), F.lit(NEGATED_WEIGHT)).otherwise(F.lit(1.0))
    hits = (
        tokens.join(weights.select("term"), on="term")
        .groupBy("headline", "y", "term")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(factor).alias("given"), F.sum(1 / factor).alias("taken"))
        .checkpoint()
    )
    scored = hits.groupBy("headline").agg(
        F.sum("n").alias("k"), F.collect_list(F.struct("term", "given", "taken")).alias("hits")
    )
    shared = (
        scored.select("k", "hits", F.explode("hits").alias("own"))
        .select("k", "own", F.explode("hits").alias("other"))
        .groupBy(F.col("own.term").alias("term"), F.col("other.term").alias("other"))
        .agg(F.sum(F.col("own.taken") * F.col("other.given") / F.col("k")).alias("shared"))
    )
    totals = hits.groupBy("term").agg(F.sum("n").alias("n"), F.sum(F.col("y") * F.col("taken")).alias("wanted"))
    damped = F.lit(step) / F.col("n")
    kept = F.when(F.col("term") == F.col("other"), F.lit(1.0)).otherwise(F.lit(0.0))
    pulls = (
        shared.join(totals, on="term")
        .select("term", "other", (kept - damped * F.col("shared")).alias("pull"), (damped * F.col("wanted")).alias("push"))
        .checkpoint()
    )
    moved = weights
    for _ in range(iterations):
        moved = (
            pulls.join(moved.withColumnRenamed("term", "other"), on="other")
            .groupBy("term")
            .agg(clamp(F.sum(F.col("pull") * F.col("w")) + F.max("push"), -1.0, 1.0).alias("w"))
        )
    moved = moved.checkpoint()
    weights = moved.unionByName(weights.join(moved, on="term", how="left_anti"))

    learned = weights.join(support.select("term", "support"), on="term", how="left").select(
        "term",
        F.col("w").alias("polarity"),
        F.lit(False).alias("is_negator"),
        F.coalesce("support", F.lit(0)).cast("long").alias("support"),
    )
    kept_negators = negators.select(
        "term",
        F.lit(None).cast("double").alias("polarity"),
        F.lit(True).alias("is_negator"),
        F.lit(None).cast("long").alias("support"),
    )
    return learned.unionByName(kept_negators)
