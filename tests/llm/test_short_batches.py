"""Sets and keys are made from short stretches of text, however long Arrow's batches are."""

import pyarrow as pa

from tickwise.llm import ngram_join, shingles


def test_keys_come_in_short_batches(monkeypatch):
    monkeypatch.setattr(shingles.text_chunks, "__defaults__", (2000,))
    texts = [None, "", *[" ".join(f"w{k}-{i}" for i in range(40)) for k in range(100)]]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], names=["doc_id", "text"])
    found = list(ngram_join._entries(80, 5)(iter([batch])))
    assert len(found) > 5
    owners = {doc for part in found for doc in part.column("doc_id").to_pylist()}
    assert owners == set(range(2, len(texts)))
