"""Empty tables, missing labels and clashing column names."""

from tickwise.llm.mixing import mix_sources
from tickwise.llm.quality import fit_classifier, score_quality

DOCUMENTS = "doc_id long, text string, source string, _part string, _block int"


def test_scores_without_labels_or_documents(spark):
    documents = spark.createDataFrame([(1, "a text", "s", "p", 7), (2, None, "s", "p", 7), (3, "", "s", "p", 7)], DOCUMENTS)
    labels = spark.createDataFrame([(9, 1)], "doc_id long, quality int")
    for table, known in ((documents, labels.limit(0)), (documents, labels), (documents.limit(0), labels)):
        classifier = fit_classifier(table, known)
        assert classifier is None
        assert [r.quality_score for r in score_quality(table, classifier).collect()] in ([1.0, 0.0, 0.0], [])


def test_a_mix_keeps_columns_of_any_name(spark):
    documents = spark.createDataFrame([(k, "a text", "ab"[k % 2], f"p{k}", k) for k in range(6)], DOCUMENTS)
    mixed = mix_sources(documents, repeats=2.0)
    assert mixed.columns == [*documents.columns, "mix_pass", "mix_position"]
    assert {tuple(r)[:5] for r in mixed.collect()} == {tuple(r) for r in documents.collect()}
    assert mix_sources(documents.limit(0), repeats=2.0).count() == 0
