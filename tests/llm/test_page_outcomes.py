"""Outcomes of labelled articles reach the hosts of their pages."""

from html import escape

from tickwise.llm.queries import page_outcomes

# Made-up articles: a short first line, characters that HTML escapes, an entity cut at the title's end.
ARTICLES = ["Short line.\nMore text follows here.", "R&D <b> \"it's\" & more\nrest", "x" * 57 + "&&& tail", "One long line " * 9]


def test_every_labelled_article_finds_its_page(spark, scratch):
    folder = f"{scratch}/articles"
    pages = [(i, f"http://h{i}.org/", f"<html><title>{escape(x.split(chr(10))[0])[:60]}</title></html>") for i, x in enumerate(ARTICLES)]
    spark.createDataFrame(list(enumerate(ARTICLES)), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(len(ARTICLES))], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    found = {r.host: r.bad for r in page_outcomes(spark, folder).collect()}
    assert found == {f"h{i}.org": 1 - i % 2 for i in range(len(ARTICLES))}


def test_a_title_with_different_outcomes_tells_nothing(spark, scratch):
    folder = f"{scratch}/shared-titles"
    texts = ["Same line.\nGood text", "Same line.\nBad text", "Own line.\nBad text"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(0, 1, 0), (1, 0, 0), (2, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    pages = [(i, f"http://h{i}.org/", f"<title>{x.splitlines()[0]}</title>") for i, x in enumerate(texts)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    assert [tuple(r) for r in page_outcomes(spark, folder).collect()] == [(2, "http://h2.org/", "h2.org", 1)]
