"""The cuts of packing cost no more than the cheapest of all ways to cut."""

import numpy as np
import pytest

from tickwise.llm.encoding import tokenizer_path
from tickwise.llm.packing import WINDOW_COST, best_cuts, pack_documents


def price(cuts, cost_at, window):
    lengths = np.diff(cuts)
    padding = sum(0 if n & (n - 1) == 0 else window - n for n in lengths.tolist())
    return padding + WINDOW_COST * len(lengths) + sum(cost_at[c] for c in cuts[1:])


def cheapest(places, cost_at, window):
    best = {0: 0.0}
    for end in places[1:]:
        ways = [best[start] + price([start, end], cost_at, window) for start in best if end - start <= window]
        best[end] = min(ways)
    return best[places[-1]]


@pytest.mark.parametrize("seed", range(40))
def test_cuts_are_the_cheapest(seed):
    draw = np.random.default_rng(seed)
    window = int(2 ** draw.integers(4, 9))
    places = np.concatenate(([0], np.cumsum(draw.integers(1, max(2, window // 3), 80))))
    costs = np.concatenate(([0.0], draw.choice([0.0, 1.0, 3.0, 6.0], 80)))
    cuts = best_cuts(places, costs, window)
    assert cuts[0] == 0 and cuts[-1] == places[-1] and np.diff(cuts).max() <= window
    cost_at = dict(zip(places.tolist(), costs.tolist()))
    assert price(cuts.tolist(), cost_at, window) == pytest.approx(cheapest(places.tolist(), cost_at, window))


def test_sequences_are_few_and_odd_tables_are_packed(spark, data_dir):
    path = tokenizer_path("byte_bpe_50k.json")
    texts = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text")
    sizes = pack_documents(texts.repartition(4), path).groupBy("sequence_id").sum("length").toPandas()["sum(length)"]
    assert len(sizes) < 1.04 * sizes.sum() / 1024 + 4
    assert pack_documents(texts.limit(0), path).count() == 0
    odd = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c"), (None, None)], "doc_id long, text string")
    assert sorted(r.doc_tokens for r in pack_documents(odd, path).collect())[0] == 1
    assert pack_documents(odd, path).where("start = 0").count() == 4
