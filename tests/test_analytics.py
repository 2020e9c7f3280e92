import datetime as dt
import math

from tickwise.operators.analytics import (
    asset_report,
    cross_asset_correlation,
    daily_kpis,
    rolling_correlation,
    sentiment_by_period,
)

D = dt.date(2024, 1, 1)
SCHEMA = (
    "execution_date date, asset string, total_price_records long, avg_price double, "
    "avg_sentiment double, total_news_records long"
)


def _summary(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_cross_asset_matrix(spark):
    rows = [(D + dt.timedelta(days=i), "A", 1, float(v), None, None) for i, v in enumerate([1, 2, 3, 4])]
    rows += [(D + dt.timedelta(days=i), "B", 1, float(v), None, None) for i, v in zip([0, 1, 3], [2, 1, 5])]
    rows += [(D + dt.timedelta(days=i), "C", 1, 7.0, None, None) for i in range(3)]
    rows += [(None, "A", 1, 9.0, None, None), (D, None, 1, 9.0, None, None), (D, "D", 1, None, None, None)]
    got = {(r.asset_a, r.asset_b): (r.n_days, r.corr) for r in cross_asset_correlation(_summary(spark, rows), block_size=1).collect()}
    assert set(got) == {("A", "A"), ("A", "B"), ("A", "C"), ("B", "B"), ("B", "C"), ("C", "C")}
    assert got[("A", "B")][0] == 3 and math.isclose(got[("A", "B")][1], 0.838628, abs_tol=1e-6)
    assert got[("A", "A")] == (4, 1.0) and got[("B", "B")] == (3, 1.0)
    assert got[("C", "C")] == (3, None) and got[("A", "C")] == (3, None) and got[("B", "C")] == (2, None)


def test_cross_asset_blocks_do_not_change_the_result(spark):
    rows = [
        (D + dt.timedelta(days=d), f"S{a:02d}", 1, float((a * 7 + d * 3) % 11), None, None)
        for a in range(12)
        for d in range(9)
    ]
    summary = _summary(spark, rows)
    one = {(r.asset_a, r.asset_b): (r.n_days, r.corr) for r in cross_asset_correlation(summary, block_size=100).collect()}
    many = {(r.asset_a, r.asset_b): (r.n_days, r.corr) for r in cross_asset_correlation(summary, block_size=2).collect()}
    assert len(one) == 12 * 13 // 2
    assert one.keys() == many.keys()
    for k in one:
        assert one[k][0] == many[k][0]
        assert (one[k][1] is None) == (many[k][1] is None)
        if one[k][1] is not None:
            assert math.isclose(one[k][1], many[k][1], abs_tol=1e-12)


def test_rolling_correlation_per_asset_and_report_order(spark):
    prices = [100, 102, 101, 105, 107, 104, 108, 110, 109]
    sentiment = [0.1, 0.1, -0.2, None, 0.5, -0.1, 0.4, 0.6, 0.0]
    rows = [(D + dt.timedelta(days=i), "A", 1, float(p), s, 1) for i, (p, s) in enumerate(zip(prices, sentiment))]
    rows += [(D + dt.timedelta(days=i), "B", 1, float(p), -s if s else s, 1) for i, (p, s) in enumerate(zip(prices, sentiment))]
    rows += [(None, "A", 1, 1.0, 1.0, 1)]
    summary = _summary(spark, rows)
    rolled = {(r.asset, r.execution_date): r.rolling_7d_corr for r in rolling_correlation(summary).collect()}
    assert round(rolled[("A", D + dt.timedelta(days=4))], 6) == 0.839839
    assert round(rolled[("B", D + dt.timedelta(days=4))], 6) == -0.839839
    assert rolled[("A", D)] is None
    report = asset_report(summary, "A").collect()
    assert report[0].execution_date is None
    dates = [r.execution_date for r in report[1:]]
    assert dates == sorted(dates, reverse=True)
    assert round(report[1].rolling_7d_corr, 6) == 0.744596
    assert round(report[2].rolling_7d_corr, 6) == 0.910681


def test_sentiment_by_period_weeks_and_months(spark):
    rows = [
        (dt.date(2024, 1, 1), "A", 1, 1.0, 0.2, 2),
        (dt.date(2024, 1, 3), "A", 1, 1.0, None, None),
        (dt.date(2024, 1, 7), "A", 1, 1.0, 0.4, 1),
        (dt.date(2024, 1, 8), "A", 1, 1.0, 0.0, 0),
        (None, "A", 1, 1.0, 0.9, 9),
        (dt.date(2024, 1, 8), None, 1, 1.0, None, None),
    ]
    weeks = {(r.period_start, r.asset): (r.avg_sentiment, r.news, r.days) for r in sentiment_by_period(_summary(spark, rows)).collect()}
    assert weeks[(dt.date(2024, 1, 1), "A")][1:] == (3, 3)
    assert math.isclose(weeks[(dt.date(2024, 1, 1), "A")][0], 0.3)
    assert weeks[(dt.date(2024, 1, 8), "A")] == (0.0, 0, 1)
    assert weeks[(dt.date(2024, 1, 8), None)] == (None, 0, 1)
    months = sentiment_by_period(_summary(spark, rows), "month").collect()
    assert {(r.period_start, r.asset) for r in months} == {(dt.date(2024, 1, 1), "A"), (dt.date(2024, 1, 1), None)}


def test_daily_kpis(spark):
    rows = [
        (D, "A", 2, 1.0, 0.5, 2),
        (D, "B", 3, 1.0, None, None),
        (D, None, 1, None, 1.0, 2),
        (D + dt.timedelta(days=1), "A", 1, 1.0, None, None),
    ]
    got = {r.execution_date: tuple(r)[1:] for r in daily_kpis(_summary(spark, rows)).collect()}
    assert got[D] == (2, 6, 4, 0.75)
    assert got[D + dt.timedelta(days=1)] == (1, 1, 0, None)


def test_asset_pivot_matches_the_summary_cell_by_cell(spark):
    from tickwise.operators.analytics import asset_pivot

    rows = [
        (D, "A", 1, 10.0, None, None),
        (D, "B", 1, 20.0, None, None),
        (D + dt.timedelta(days=1), "A", 1, 11.0, None, None),
        (D + dt.timedelta(days=1), "C", 1, 99.0, None, None),
        (None, "A", 1, 5.0, None, None),
        (D, None, 1, 7.0, None, None),
    ]
    summary = _summary(spark, rows)
    pivot = asset_pivot(summary, "avg_price", ["A", "B", "Z"])
    assert pivot.columns == ["execution_date", "A", "B", "Z"]
    got = {r.execution_date: (r.A, r.B, r.Z) for r in pivot.collect()}
    expected = {}
    for day, asset, _, price, _, _ in rows:
        if day is None:
            continue
        cells = expected.setdefault(day, {})
        if asset in ("A", "B", "Z"):
            cells[asset] = price
    assert got == {day: (cells.get("A"), cells.get("B"), cells.get("Z")) for day, cells in expected.items()}


def test_pairs_of_points_are_not_shuffled(spark):
    points = spark.range(600).selectExpr("date_add(date'2024-01-01', int(id % 20)) AS execution_date", "concat('A', id div 20) AS asset", "double(id * id % 17) AS avg_price")
    found = cross_asset_correlation(points)
    assert found.count() == 30 * 31 // 2
    assert "hashpartitioning(asset_a" not in found._jdf.queryExecution().executedPlan().toString()
