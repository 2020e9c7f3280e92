"""Joins of tables that grow with the documents collect nothing on Spark's driver."""

from tickwise.llm import components


def test_star_contractions_do_not_broadcast(spark):
    edges = components.written(spark.range(1, 2000).selectExpr("id AS a", "id - 1 AS b"), "test-edges")
    for step in (components._large_star, components._small_star):
        found = step(edges)
        found.write.format("noop").mode("overwrite").save()
        plan = found._jdf.queryExecution().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
