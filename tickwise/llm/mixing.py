"""Mix sources to target weights by temperature, in DataFrame operations only.

A source that holds share ``p`` of all tokens gets weight ``p ** exponent``,
normalised.  The exponent is found by bisection so that the mix reaches a given
entropy, or repeats no source more often than a limit.  Weights become passes
over each source: every source is cut into hashed blocks, each pass takes them
in its own random order, and the last pass stops where the source's budget
ends.  The rows of a block are dealt over its stretch of the mix, so that
sources alternate row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickwise.llm.storage import written

#: Blocks per source: a budget is met to within half of one.
BLOCKS = 1024
_SECTIONS = 16
_ROUNDS = 5


def estimated_tokens(text: Column) -> Column:
    """A cheap stand-in for a text's tokens: one for every four bytes, or for every word if those are more.

    Bytes grow with a text in every script, also where no spaces part the words.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit(""))) + 1
    return F.greatest(words, F.ceil(F.octet_length(text) / 4))


def source_weights(totals: DataFrame, entropy: float | None = None, repeats: float | None = None) -> tuple[float, float]:
    """Exponent between 0 and 1 and the weights' sum, for ``totals`` (``part``, ``tokens``).

    With ``entropy`` (in nats) the exponent is the largest whose weights reach
    it; with ``repeats`` it is the smallest whose smallest source is used at
    most that many times as often as the largest.  An exponent of 1 keeps the
    natural shares.  Only one row per tried exponent comes to the driver.
    """
    if (entropy is None) == (repeats is None):
        raise ValueError("give either entropy or repeats")
    everything = totals.agg(F.sum("tokens").cast("double")).first()[0]
    if not everything:
        return 1.0, 1.0
    share = F.col("tokens") / F.lit(everything)
    low, high = 0.0, 1.0
    for _ in range(_ROUNDS):
        tried = [low + (high - low) * k / _SECTIONS for k in range(_SECTIONS + 1)]
        weight = F.pow(share, F.col("exponent"))
        found = (
            totals.select("tokens", F.explode(F.array(*map(F.lit, tried))).alias("exponent"))
            .groupBy("exponent")
            .agg(
                F.sum(weight).alias("total"),
                (F.log(F.sum(weight)) - F.sum(weight * F.log(weight)) / F.sum(weight)).alias("entropy"),
                (F.max(weight / share) / F.min(weight / share)).alias("repeats"),
            )
            .orderBy("exponent")
            .collect()
        )
        if entropy is not None:  # falls as the exponent grows
            at = max((i for i, x in enumerate(found) if x.entropy >= entropy), default=0)
            low, high = tried[at], tried[min(at + 1, _SECTIONS)]
            chosen = found[at]
        else:
            at = min((i for i, x in enumerate(found) if x.repeats <= repeats), default=_SECTIONS)
            low, high = tried[max(at - 1, 0)], tried[at]
            chosen = found[at]
    return chosen.exponent, chosen.total


def mix_sources(
    documents: DataFrame,
    tokens: Column | None = None,
    entropy: float | None = None,
    repeats: float | None = None,
    budget: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """``documents`` (with ``doc_id``, ``source``) repeated and ordered to the target weights.

    ``tokens`` gives a row's size (default: `estimated_tokens` of ``text``) and
    ``budget`` the tokens of the whole mix.  Without a budget the mix is the
    smallest that uses every source in full at least once, so no document is
    lost.  Each use of a row has its ``mix_pass`` (from 1) and ``mix_position``
    (0 to 1): read in the order of positions, the mix has its target weights
    throughout.  Rows come back in that order, each partition with a stretch of
    the mix, wherever the sources lay before.

    Rows with a NULL source form a source of their own.  Repeated rows count
    each for itself.  Columns named like the two new ones are replaced.
    """
    tokens = estimated_tokens(F.col("text")) if tokens is None else tokens
    # Columns named like those used on the way wait under other names.
    own_names = {f"_kept{k}": x for k, x in enumerate(documents.columns) if x.lower() in ("_part", "_block", "_uses", "_use")}
    documents = documents.withColumnsRenamed({x: y for y, x in own_names.items()})
    kept = [x for x in documents.columns if x.lower() not in ("mix_pass", "mix_position")]
    rows = documents.withColumns(
        {
            "_part": F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")),
            "_block": F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BLOCKS)).cast("int"),
        }
    )
    blocks = written(
        rows.groupBy("_part", "_block").agg(F.sum(F.greatest(tokens, F.lit(1))).cast("double").alias("tokens")), "mix-blocks"
    )
    totals = blocks.groupBy("_part").agg(F.sum("tokens").alias("tokens"))
    exponent, total = source_weights(totals, entropy, repeats)
    everything, largest = totals.agg(F.sum("tokens"), F.max("tokens")).first()
    if budget is None and everything:
        budget = everything * total * (largest / everything) ** (1 - exponent)
    quota = F.lit(budget or 0.0) * F.pow(F.col("own") / F.lit(everything or 1.0), F.lit(exponent)) / F.lit(total)

    source = Window.partitionBy("_part")  # at most BLOCKS rows each
    uses = blocks.withColumn("own", F.sum("tokens").over(source)).withColumn("quota", quota + F.lit(1e-6))
    full = F.floor(F.col("quota") / F.col("own"))
    uses = uses.select(
        "_part", "_block", "tokens", "own", "quota", full.alias("full"), F.explode(F.sequence(F.lit(1), full + 1)).alias("mix_pass")
    )
    shuffled = Window.partitionBy("_part", "mix_pass").orderBy(F.xxhash64("_part", "_block", "mix_pass", F.lit(seed)), "_block")
    before = F.sum("tokens").over(shuffled) - F.col("tokens")
    uses = (
        uses.withColumn("before", before)
        .where("mix_pass <= full OR before + tokens / 2 <= quota - full * own")
        .select(
            "_part",
            "_block",
            F.struct(
                F.col("mix_pass").cast("int").alias("mix_pass"),
                (((F.col("mix_pass") - 1) * F.col("own") + F.col("before")) / F.col("quota")).alias("start"),
                (F.col("tokens") / F.col("quota")).alias("stretch"),
            ).alias("use"),
        )
    )
    # At most one use per pass, so the list is as long as the source is repeated.
    uses = uses.groupBy("_part", "_block").agg(F.collect_list("use").alias("_uses"))
    mixed = rows.join(uses, ["_part", "_block"]).withColumn("_use", F.explode("_uses"))
    within = F.pmod(F.xxhash64("doc_id", "_use.mix_pass", F.lit(seed + 1)), F.lit(1 << 20)) / (1 << 20)
    position = F.least(F.lit(1.0), F.col("_use.start") + F.col("_use.stretch") * within)
    mixed = mixed.select(*kept, "_use.mix_pass", position.alias("mix_position")).withColumnsRenamed(own_names)
    return mixed.repartitionByRange("mix_position").sortWithinPartitions("mix_position")
