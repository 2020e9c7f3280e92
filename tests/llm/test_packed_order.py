"""Packing follows the order of the table, also when a small one is spread over more tasks."""

from tickwise.llm.encoding import tokenizer_path
from tickwise.llm.packing import pack_documents


def test_a_small_table_is_packed_in_its_order(spark):
    table = spark.range(0, 600, 1, 2).selectExpr("600 - id AS doc_id", "concat('Text number ', id, '.') AS text")
    pieces = pack_documents(table, tokenizer_path("byte_bpe_50k.json")).where("start = 0").orderBy("sequence_id", "offset")
    assert [r.doc_id for r in pieces.collect()] == list(range(600, 0, -1))
