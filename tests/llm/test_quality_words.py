"""Quality depends on the words of a text, not only on its shape."""

import numpy as np

from tickwise.llm.quality import fit_classifier, score_quality


def test_texts_of_one_shape_differ_by_their_words(spark):
    # Made-up texts: both kinds have words of five random letters, each from a vocabulary of its own.
    draw = np.random.default_rng(1)
    words = ["".join(draw.choice(list("abcdefghijklmnopqrstuvwxyz"), 5)) for _ in range(160)]
    rows = [(i, " ".join(draw.choice(words[i % 2 :: 2], 50)) + ".") for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    classifier = fit_classifier(table, spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int"))
    found = score_quality(table.where("doc_id >= 200"), classifier).collect()
    assert np.mean([(r.quality_score >= 0.5) == r.doc_id % 2 for r in found]) > 0.95
