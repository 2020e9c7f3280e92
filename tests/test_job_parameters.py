"""Ready-made jobs called with other parameters than their defaults."""

from tickwise.plans import catalog


def test_backfill_parameters(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    bars = spark.read.parquet(f"{folder}/daily_bars.parquet")
    asset = bars.where("close > 0 AND bar_date >= '2024-02-20' AND bar_date < '2024-03-01'").first().asset
    expected = bars.where("bar_date >= '2024-02-20' AND bar_date < '2024-03-01' AND close IS NOT NULL AND NOT isnan(close)")
    expected = expected.where(bars.asset == asset).count()
    prices = catalog.price_history_backfill(spark, folder, as_of="2024-03-01", days=10, assets=[asset]).collect()
    assert len(prices) == expected and {r.asset for r in prices} == {asset}
    given = dict(as_of="2024-03-01", days=10, assets=[asset], template="On {asset}", publisher="Desk")
    news = catalog.news_history_backfill(spark, folder, **given).collect()
    assert len(news) == expected
    assert {(r.title, r.publisher) for r in news} == {(f"On {asset}", "Desk")}
    seeds = [
        [r.sentiment_polarity for r in catalog.news_history_backfill(spark, folder, days=40, seed=seed).orderBy("asset", "timestamp").collect()]
        for seed in (1, 1, 2)
    ]
    assert seeds[0] == seeds[1] != seeds[2]


def test_summary_parameters(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    chosen = [r.asset for r in spark.read.parquet(f"{folder}/history_prices.parquet").where("asset <> ''").select("asset").distinct().limit(2).collect()]
    pairs = catalog.cross_asset_correlation(spark, folder, assets=chosen).collect()
    assert {a for r in pairs for a in (r.asset_a, r.asset_b)} == set(chosen)
    document = catalog.summary_search_documents(spark, folder, index="other").first()
    assert '"_index":"other"' in document.action.replace(" ", "")
