"""Live jobs over topics that are archived as a folder of several files."""

import os
import uuid

import pyarrow.parquet as pq
import pytest

from tickwise.plans import catalog

TABLES = ("quote_messages", "headline_messages", "sentiment_lexicon", "daily_bars")


@pytest.fixture(scope="module")
def folders(data_dir, scratch):
    """The same tables with each topic as one file, and as a folder of three."""
    single, several = f"{data_dir}/sf0.001", os.path.join(scratch, uuid.uuid4().hex)
    for name in TABLES:
        table = pq.read_table(f"{single}/{name}.parquet")
        os.makedirs(f"{several}/{name}.parquet")
        step = -(-table.num_rows // 3)
        for k in range(3):
            pq.write_table(table.slice(k * step, step), f"{several}/{name}.parquet/part-{k}.parquet")
    return single, several


def _same_rows(spark, folders, job):
    one, other = (job(spark, folder) for folder in folders)
    digits = [f"round({c}, 9) AS {c}" if kind == "double" else c for c, kind in one.dtypes]
    one, other = one.selectExpr(*digits), other.selectExpr(*digits)
    assert one.count() > 0
    assert one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


def test_price_stats(spark, folders):
    _same_rows(spark, folders, catalog.live_daily_price_stats)


def test_landed_prices(spark, folders):
    _same_rows(spark, folders, catalog.live_price_ingest)


def test_daily_sentiment(spark, folders):
    _same_rows(spark, folders, catalog.live_daily_sentiment)


def test_quote_board(spark, folders):
    _same_rows(spark, folders, catalog.live_quote_board)


def test_quarantine(spark, folders):
    _same_rows(spark, folders, catalog.message_quarantine)
