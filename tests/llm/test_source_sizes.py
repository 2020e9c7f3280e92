"""Sources are sized alike in every script."""

import pytest
from pyspark.sql import functions as F

from tickwise.llm.mixing import mix_sources


def test_a_large_source_without_spaces_is_not_repeated(spark):
    texts = {"spaces": "some words " * 30, "lines": "some\nwords\n" * 30, "none": "数据处理引擎" * 18, "small": "some words " * 3}
    rows = [(100 * k + i, source, text) for k, (source, text) in enumerate(texts.items()) for i in range(100)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string"), repeats=2.0)
    uses = {r.source: r["count"] for r in mixed.groupBy("source").agg(F.count("*").alias("count")).collect()}
    assert uses["small"] == pytest.approx(200, abs=4)
    assert all(uses[x] == pytest.approx(100, abs=4) for x in ("spaces", "lines", "none"))
