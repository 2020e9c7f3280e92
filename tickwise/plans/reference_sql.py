"""DuckDB SQL stating what several catalog jobs return, used to check them.

Each constant runs over views named after the tables in the folder
(``history_prices``, ``stream_news``, ...).  They restate the rules in plain
SQL, independently of the Spark code, so a test can compare the two.
"""

# The event day: the date written at the start of a timestamp string.
_EVENT_DAY = r"TRY_CAST(regexp_extract({col}, '^(\d{{4}}-\d{{2}}-\d{{2}})(?:$|[ T])', 1) AS DATE)"


def _event_day(col: str) -> str:
    return _EVENT_DAY.format(col=col)


def _summary_cte(prefix: str = "WITH ", extra_prices: str = "", extra_news: str = "") -> str:
    """The daily summary without ``created_at`` as a CTE named ``summary``.

    ``extra_prices`` and ``extra_news`` name further relations (with the
    layer columns) to union into the price and news sides.
    """
    more_prices = f"UNION ALL SELECT asset, price, timestamp FROM {extra_prices}" if extra_prices else ""
    more_news = (
        f"UNION ALL SELECT asset, timestamp, CAST(sentiment_polarity AS DOUBLE) FROM {extra_news}"
        if extra_news
        else ""
    )
    return f"""{prefix}prices AS (
    SELECT asset, price, timestamp FROM history_prices
    UNION ALL
    SELECT asset, price, timestamp FROM stream_prices
    {more_prices}
), news AS (
    SELECT asset, timestamp, CAST(sentiment_polarity AS DOUBLE) AS score FROM history_news
    UNION ALL
    SELECT asset, timestamp, CAST(sentiment_polarity AS DOUBLE) AS score FROM stream_news
    {more_news}
), price_side AS (
    SELECT {_event_day('timestamp')} AS execution_date, asset,
           count(price) AS total_price_records, avg(price) AS avg_price,
           min(price) AS min_price, max(price) AS max_price
    FROM prices GROUP BY ALL
), news_side AS (
    SELECT {_event_day('timestamp')} AS execution_date, asset,
           avg(score) AS avg_sentiment, count(score) AS total_news_records
    FROM news GROUP BY ALL
), summary AS (
    SELECT p.execution_date, p.asset, p.total_price_records, p.avg_price, p.min_price,
           p.max_price, n.avg_sentiment, n.total_news_records
    FROM price_side p
    LEFT JOIN news_side n ON p.execution_date = n.execution_date AND p.asset = n.asset
)
"""


DAILY_SUMMARY_CTE = _summary_cte()


def _safe_corr(x: str, y: str, over: str = "") -> str:
    """Pearson correlation, NULL when a side is constant up to 1e-10 relative spread."""
    sxy, sxx, syy, n, mx, my = (
        f"regr_{k}({y}, {x}){over}" for k in ("sxy", "sxx", "syy", "count", "avgx", "avgy")
    )
    return (
        f"CASE WHEN {sxx} > {n} * {mx} * {mx} * 1e-20 AND {syy} > {n} * {my} * {my} * 1e-20 "
        f"THEN greatest(least({sxy} / sqrt({sxx} * {syy}), 1.0), -1.0) END"
    )


ROLLING_PRICE_SENTIMENT_CORR_SQL = (
    DAILY_SUMMARY_CTE
    + f"""
SELECT execution_date, asset, avg_price, avg_sentiment,
       {_safe_corr('avg_price', 'avg_sentiment', ' OVER w')} AS rolling_7d_corr
FROM summary
WINDOW w AS (PARTITION BY asset ORDER BY execution_date ASC NULLS LAST
             ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""
)

ASSET_CORR_REPORT_SQL = (
    DAILY_SUMMARY_CTE
    + f"""
SELECT execution_date, avg_price AS price, avg_sentiment AS sentiment,
       {_safe_corr('avg_price', 'avg_sentiment', ' OVER w')} AS rolling_7d_corr
FROM summary
WHERE asset = 'QVX-USD'
WINDOW w AS (ORDER BY execution_date ASC NULLS LAST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
ORDER BY execution_date DESC NULLS FIRST
"""
)

CROSS_ASSET_CORRELATION_SQL = (
    DAILY_SUMMARY_CTE
    + f"""
, points AS (
    SELECT execution_date, asset, avg_price AS v FROM summary
    WHERE execution_date IS NOT NULL AND asset IS NOT NULL AND avg_price IS NOT NULL
)
SELECT a.asset AS asset_a, b.asset AS asset_b, count(*) AS n_days,
       {_safe_corr('a.v', 'b.v')} AS corr
FROM points a JOIN points b ON a.execution_date = b.execution_date AND a.asset <= b.asset
GROUP BY a.asset, b.asset
"""
)

SENTIMENT_BY_ASSET_PERIOD_SQL = (
    DAILY_SUMMARY_CTE
    + """
SELECT CAST(date_trunc('week', execution_date) AS DATE) AS period_start, asset,
       avg(avg_sentiment) AS avg_sentiment,
       CAST(sum(coalesce(total_news_records, 0)) AS BIGINT) AS news,
       count(*) AS days
FROM summary WHERE execution_date IS NOT NULL
GROUP BY ALL
"""
)

DAILY_MARKET_KPIS_SQL = (
    DAILY_SUMMARY_CTE
    + """
SELECT execution_date,
       count(DISTINCT asset) AS assets_quoted,
       CAST(sum(total_price_records) AS BIGINT) AS price_records,
       CAST(sum(coalesce(total_news_records, 0)) AS BIGINT) AS news_records,
       sum(CASE WHEN avg_sentiment IS NOT NULL AND total_news_records IS NOT NULL
                THEN avg_sentiment * total_news_records END)
         / nullif(sum(CASE WHEN avg_sentiment IS NOT NULL AND total_news_records IS NOT NULL
                          THEN total_news_records END), 0) AS weighted_sentiment
FROM summary GROUP BY execution_date
"""
)

DAILY_SENTIMENT_DEDUP_SQL = f"""
WITH news AS (
    SELECT DISTINCT asset, title, publisher, timestamp, score FROM (
        SELECT asset, title, publisher, timestamp, CAST(sentiment_polarity AS DOUBLE) AS score
        FROM history_news
        UNION ALL
        SELECT asset, title, publisher, timestamp, CAST(sentiment_polarity AS DOUBLE) AS score
        FROM stream_news)
)
SELECT {_event_day('timestamp')} AS execution_date, asset,
       avg(score) AS avg_sentiment, count(score) AS total_news_records
FROM news GROUP BY ALL
"""

LAYER_OVERLAP_DAYS_SQL = f"""
WITH h AS (
    SELECT {_event_day('timestamp')} AS execution_date, asset,
           count(*) AS history_rows, avg(price) AS history_avg
    FROM history_prices WHERE price IS NOT NULL GROUP BY ALL
), s AS (
    SELECT {_event_day('timestamp')} AS execution_date, asset,
           count(*) AS stream_rows, avg(price) AS stream_avg
    FROM stream_prices WHERE price IS NOT NULL GROUP BY ALL
)
SELECT h.execution_date, h.asset, history_rows, stream_rows, history_avg, stream_avg,
       CASE WHEN history_avg <> 0 THEN (stream_avg - history_avg) / abs(history_avg) END AS rel_gap
FROM h JOIN s ON h.execution_date = s.execution_date AND h.asset = s.asset
"""

QUOTE_PRICE_SOURCE_SQL = """
WITH c AS (
    SELECT snapshot_id, asset, bars,
           CASE WHEN last_price IS NOT NULL AND last_price <> 0 THEN last_price ELSE previous_close END AS cand,
           CASE WHEN last_price IS NOT NULL AND last_price <> 0 THEN 'last' ELSE 'previous' END AS src
    FROM quote_snapshots
), r AS (
    SELECT snapshot_id, asset,
           (cand IS NULL OR isnan(cand) OR cand = 0) AND coalesce(len(bars), 0) > 0 AS use_bar,
           cand, src, bars
    FROM c
), p AS (
    SELECT snapshot_id, asset,
           CASE WHEN use_bar THEN bars[-1].close ELSE cand END AS chosen_price,
           CASE WHEN use_bar THEN 'bar' ELSE src END AS source
    FROM r
)
SELECT snapshot_id, asset, chosen_price, source,
       NOT (chosen_price IS NULL OR isnan(chosen_price) OR chosen_price = 0) AS usable
FROM p
"""

QUOTE_POLL_PUBLISH_SQL = f"""
WITH resolved AS ({QUOTE_PRICE_SOURCE_SQL}),
ticks AS (
    SELECT r.snapshot_id, r.asset,
           CAST(round(CAST(r.chosen_price AS DECIMAL(38, 6)), 2) AS DOUBLE) AS price,
           strftime(q.polled_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS timestamp
    FROM resolved r JOIN quote_snapshots q USING (snapshot_id)
    WHERE r.usable
)
SELECT snapshot_id, asset, price, timestamp,
       CAST(to_json(struct_pack(asset := asset, price := price, timestamp := timestamp)) AS VARCHAR) AS value
FROM ticks
"""

NEWS_POLL_PUBLISH_SQL = """
WITH items AS (
    SELECT response_id, asset, polled_at, pos, items[pos] AS item
    FROM (SELECT response_id, asset, polled_at, items,
                 unnest(range(1, least(len(items), 5) + 1)) AS pos
          FROM feed_responses)
), fields AS (
    SELECT response_id, CAST(pos AS INTEGER) AS position, asset,
           coalesce(nullif(item.content.title, ''), item.title) AS title,
           coalesce(nullif(item.content.provider.displayName, ''), item.publisher, 'Unknown') AS publisher,
           coalesce(
               nullif(item.content.pubDate, ''),
               CASE WHEN item.providerPublishTime <> 0
                    THEN strftime(to_timestamp(item.providerPublishTime) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') END,
               strftime(polled_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')) AS timestamp
    FROM items
)
SELECT response_id, position, asset, title, publisher, timestamp,
       CAST(to_json(struct_pack(asset := asset, title := title, publisher := publisher, timestamp := timestamp))
            AS VARCHAR) AS value
FROM fields WHERE title IS NOT NULL AND title <> ''
"""

DAILY_BAR_RETURNS_SQL = """
WITH b AS (
    SELECT asset, bar_date, close,
           lag(close) OVER (PARTITION BY asset ORDER BY bar_date, close) AS prev
    FROM daily_bars WHERE close IS NOT NULL AND NOT isnan(close)
), r AS (
    SELECT asset, bar_date, close,
           CASE WHEN prev IS NULL OR prev = 0 THEN 0.0 ELSE close / prev - 1 END AS daily_return
    FROM b
)
SELECT asset, bar_date, close, daily_return,
       greatest(least(daily_return * 15, 0.95), -0.95) AS implied_sentiment
FROM r
"""

PRICE_HISTORY_BACKFILL_SQL = """
SELECT asset, close AS price, strftime(bar_date, '%Y-%m-%d') || ' 00:00:00' AS timestamp
FROM daily_bars
WHERE close IS NOT NULL AND NOT isnan(close)
  AND bar_date >= DATE '2024-04-01' - INTERVAL 90 DAY AND bar_date < DATE '2024-04-01'
"""

def _scored(source: str, columns: str) -> str:
    """CTEs ``lex``, ``neg``, ``tok``, ``hits``, ``scored``: rows with a lexicon ``score``.

    ``source`` is a relation with a ``title`` column; ``columns`` lists the
    columns of it to keep.
    """
    return f"""
lex AS (
    SELECT map(list(lower(term)), list(polarity)) AS weights
    FROM sentiment_lexicon
    WHERE NOT is_negator AND polarity IS NOT NULL
      AND lower(term) NOT IN (SELECT lower(term) FROM sentiment_lexicon WHERE is_negator)
), neg AS (
    SELECT list(lower(term)) AS negators FROM sentiment_lexicon WHERE is_negator
), tok AS (
    SELECT {columns},
           regexp_extract_all(replace(lower(title), '’', ''''), '{_TOKEN}') AS t
    FROM {source}
), hits AS (
    SELECT tok.*, list_filter(
        list_transform(range(1, len(t) + 1), lambda i:
            CASE WHEN i > 1 AND list_contains(negators, t[i - 1])
                 THEN -0.5 * weights[t[i]] ELSE weights[t[i]] END),
        lambda v: v IS NOT NULL) AS h
    FROM tok, lex, neg
), scored AS (
    SELECT * EXCLUDE (t, h),
           CASE WHEN len(h) > 0 THEN greatest(least(list_sum(h) / len(h), 1.0), -1.0) ELSE 0.0 END
             AS score
    FROM hits
)
"""


# Tokens: maximal runs of Unicode letters, marks, digits and apostrophes.
_TOKEN = r"[\p{L}\p{M}\p{N}'']+"

NEWS_HISTORY_BACKFILL_SQL = """
WITH kept AS (
    SELECT asset, bar_date, close,
           lag(close) OVER (PARTITION BY asset ORDER BY bar_date, close) AS prev
    FROM daily_bars
    WHERE close IS NOT NULL AND NOT isnan(close)
      AND bar_date >= DATE '2024-04-01' - INTERVAL 90 DAY AND bar_date < DATE '2024-04-01'
), scored AS (
    SELECT asset, bar_date,
           greatest(least(15 * CASE WHEN prev IS NULL OR prev = 0 THEN 0.0 ELSE close / prev - 1 END,
                          0.95), -0.95) AS base,
           (CAST(('0x' || substr(md5(concat_ws('|', '0', asset, CAST(bar_date AS VARCHAR))), 1, 8)) AS BIGINT)
              / 4294967296.0 * 2 - 1) * 0.1 AS noise
    FROM kept
)
SELECT asset, asset || ': closing price and change on the day' AS title,
       'History desk' AS publisher,
       strftime(bar_date, '%Y-%m-%d') || ' 00:00:00' AS timestamp,
       greatest(least(round(base + noise, 2) + 0.0, 1.0), -1.0) AS sentiment_polarity
FROM scored
"""

HEADLINE_SCORE_SQL = (
    "WITH src AS (SELECT asset, title, timestamp, "
    "CAST(sentiment_polarity AS DOUBLE) AS landed_polarity FROM stream_news),"
    + _scored("src", "asset, title, timestamp, landed_polarity")
    + "SELECT asset, title, timestamp, score AS sentiment_polarity, landed_polarity FROM scored"
)


# Topic messages decoded: one complete JSON object, typed fields, strict time.
_STRICT_TIME = (
    r"^\d{4}-\d{2}-\d{2}(?: \d{2}:\d{2}:\d{2}(?:\.\d+)?"
    r"|T\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:Z|[+-]\d{2}:\d{2})?)$"
)


def _decoded(table: str, strings: list[str], numbers: list[str], keep: str) -> str:
    def string_field(name: str) -> str:
        return (
            f"CASE WHEN json_type(j, '$.{name}') = 'VARCHAR' "
            f"THEN json_extract_string(j, '$.{name}') END AS {name}"
        )

    def number_field(name: str) -> str:
        return (
            f"CASE WHEN json_type(j, '$.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') "
            f"THEN CAST(json_extract(j, '$.{name}') AS DOUBLE) END AS {name}"
        )

    fields = ", ".join([string_field(n) for n in strings] + [number_field(n) for n in numbers])
    return f"""
    SELECT {keep}, ok, txt, {fields} FROM (
        SELECT *, CAST(CASE WHEN ok THEN txt END AS JSON) AS j FROM (
            SELECT {keep}, txt,
                   coalesce(json_valid(txt), false)
                   AND coalesce(json_type(CASE WHEN json_valid(txt) THEN txt END) = 'OBJECT', false) AS ok
            FROM (SELECT {keep}, TRY(decode(value)) AS txt FROM {table})))
"""


def _event_time(col: str) -> str:
    zoned = rf"CASE WHEN regexp_matches({col}, '(Z|[+-]\d{{2}}:\d{{2}})$') THEN {col} ELSE {col} || 'Z' END"
    return (
        f"CASE WHEN regexp_matches({col}, '{_STRICT_TIME}') "
        f"THEN TRY_CAST({zoned} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END"
    )


_PRICE_MESSAGES = f"""
WITH decoded AS ({_decoded('quote_messages', ['asset', 'timestamp'], ['price'], 'kafka_partition, msg_offset, arrived_at')}),
prices AS (
    SELECT kafka_partition, msg_offset, arrived_at AT TIME ZONE 'UTC' AS arrived_at, ok, txt,
           asset, price, timestamp, {_event_time('timestamp')} AS event_time
    FROM decoded
)
"""

_NEWS_MESSAGES = f"""
WITH decoded AS ({_decoded('headline_messages', ['asset', 'title', 'publisher', 'timestamp'], [], 'kafka_partition, msg_offset, arrived_at')}),
news AS (
    SELECT arrived_at AT TIME ZONE 'UTC' AS arrived_at, asset, title, publisher, timestamp
    FROM decoded
)
"""

LIVE_PRICE_INGEST_SQL = _PRICE_MESSAGES + "SELECT asset, price, timestamp, event_time FROM prices"

_CHECKED_MESSAGES = (
    _PRICE_MESSAGES
    + """
, checked AS (
    SELECT kafka_partition, msg_offset,
           CASE WHEN NOT ok THEN 'malformed'
                WHEN asset IS NULL OR asset = '' THEN 'missing_asset'
                WHEN price IS NULL THEN 'bad_price'
                WHEN event_time IS NULL THEN 'bad_timestamp'
                ELSE 'ok' END AS status,
           asset, price, timestamp, event_time, txt AS raw
    FROM prices
)
"""
)

MESSAGE_QUARANTINE_SQL = _CHECKED_MESSAGES + "SELECT * FROM checked"

QUARANTINE_BY_REASON_SQL = (
    _CHECKED_MESSAGES
    + f"""
SELECT {_event_day('timestamp')} AS execution_date, asset, status, count(*) AS messages
FROM checked GROUP BY ALL
"""
)

LATE_ARRIVAL_DAYS_SQL = (
    _PRICE_MESSAGES
    + f"""
, late AS (
    SELECT {_event_day('timestamp')} AS execution_date, asset, arrived_at, event_time
    FROM prices
)
SELECT execution_date, asset, count(*) AS late_messages,
       CAST(max(floor((epoch_us(arrived_at) - epoch_us(event_time)) / 1000000)) AS BIGINT) AS max_delay_seconds,
       max(arrived_at) AS last_arrived_at
FROM late
WHERE execution_date IS NOT NULL AND CAST(arrived_at AS DATE) > execution_date
GROUP BY ALL
"""
)

LIVE_DAILY_PRICE_STATS_SQL = (
    _PRICE_MESSAGES
    + f"""
SELECT {_event_day('timestamp')} AS execution_date, asset, count(*) AS messages,
       count(price) AS total_price_records, avg(price) AS avg_price,
       min(price) AS min_price, max(price) AS max_price
FROM prices GROUP BY ALL
"""
)

HEADLINE_SIGHTINGS_SQL = (
    _NEWS_MESSAGES
    + """
SELECT asset, title, publisher, timestamp, count(*) AS sightings,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM news WHERE title IS NOT NULL
GROUP BY ALL
"""
)

_LANDED_NEWS = f"""
WITH decoded AS ({_decoded('headline_messages', ['asset', 'title', 'publisher', 'timestamp'], [], 'kafka_partition, msg_offset')}),
src AS (SELECT asset, title, publisher, timestamp, {_event_time('timestamp')} AS event_time FROM decoded),
{_scored('src', 'asset, title, publisher, timestamp, event_time')}
, landed_news AS (
    SELECT asset, title, publisher, timestamp, event_time, score AS sentiment_polarity FROM scored
)
"""

LIVE_NEWS_INGEST_SQL = _LANDED_NEWS + "SELECT * FROM landed_news"

LIVE_HEADLINE_DEDUP_SQL = _LANDED_NEWS + "SELECT DISTINCT * FROM landed_news WHERE title IS NOT NULL"

LIVE_DAILY_SENTIMENT_SQL = (
    _LANDED_NEWS
    + f"""
SELECT {_event_day('timestamp')} AS execution_date, asset,
       avg(sentiment_polarity) AS avg_sentiment, count(*) AS total_news_records
FROM landed_news GROUP BY ALL
"""
)

END_TO_END_DAILY_REFRESH_SQL = (
    _LANDED_NEWS
    + ", landed_prices AS ("
    + _decoded("quote_messages", ["asset", "timestamp"], ["price"], "kafka_partition")
    + ")"
    + _summary_cte(", ", "landed_prices", "landed_news")
    + f"""
SELECT execution_date, asset, total_price_records, avg_price, avg_sentiment, total_news_records,
       {_safe_corr('avg_price', 'avg_sentiment', ' OVER w')} AS rolling_7d_corr
FROM summary
WINDOW w AS (PARTITION BY asset ORDER BY execution_date ASC NULLS LAST
             ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""
)

PRICE_SENTIMENT_TREND_SQL = (
    DAILY_SUMMARY_CTE
    + """
SELECT execution_date, avg_price AS price, avg_sentiment AS sentiment
FROM summary WHERE asset = 'QVX-USD'
ORDER BY execution_date DESC NULLS FIRST
"""
)

SYMBOL_CASE_VARIANTS_SQL = """
WITH counts AS (
    SELECT upper(asset) AS canonical, asset, layer, count(*) AS rows
    FROM (
        SELECT asset, 'history' AS layer FROM history_prices
        UNION ALL
        SELECT asset, 'stream' AS layer FROM stream_prices
    )
    WHERE asset IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM counts
WHERE canonical IN (SELECT canonical FROM counts GROUP BY canonical HAVING count(DISTINCT asset) > 1)
"""

_TICKS = """ticks AS (
    SELECT asset, event_time, price FROM stream_prices
    WHERE asset IS NOT NULL AND event_time IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
)"""

HEADLINE_PRICE_IMPACT_SQL = f"""
WITH {_TICKS}, lowest AS (
    SELECT asset, event_time, min(price) AS price FROM ticks GROUP BY ALL
), headlines AS (
    SELECT asset, title, publisher, event_time, avg(CAST(sentiment_polarity AS DOUBLE)) AS sentiment_polarity
    FROM stream_news WHERE asset IS NOT NULL AND title IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
)
SELECT h.asset, title, publisher, CAST(h.event_time AS TIMESTAMP) AS event_time, sentiment_polarity, b.price AS price_before, a.price AS price_after,
       CASE WHEN b.price <> 0 THEN a.price / b.price - 1 END AS price_change
FROM headlines h
ASOF LEFT JOIN lowest b ON h.asset = b.asset AND h.event_time >= b.event_time
ASOF LEFT JOIN lowest a ON h.asset = a.asset AND h.event_time + INTERVAL 24 HOUR <= a.event_time
"""

HEADLINE_WORD_IMPACT_SQL = f"""
WITH moved AS (
    SELECT title, price_change, sentiment_polarity FROM ({HEADLINE_PRICE_IMPACT_SQL})
    WHERE isfinite(price_change) AND price_before >= 0
), words AS (
    SELECT unnest(list_distinct(regexp_extract_all(lower(replace(title, '’', '''')), '[\\p{{L}}\\p{{M}}\\p{{N}}'']+'))) AS word,
           price_change, sentiment_polarity
    FROM moved
)
SELECT word, count(*) AS headlines, avg(price_change) AS avg_change,
       avg(CAST(price_change > 0 AS DOUBLE)) AS up_share, avg(sentiment_polarity) AS avg_sentiment
FROM words GROUP BY word
"""

PRICE_CANDLES_SQL = f"""
WITH {_TICKS}
SELECT asset, CAST(date_trunc('hour', event_time) AS TIMESTAMP) AS candle_start, first(price ORDER BY event_time, price) AS open,
       max(price) AS high, min(price) AS low, last(price ORDER BY event_time, price) AS close, count(*) AS ticks
FROM ticks GROUP BY ALL
"""

PRICE_GAP_BACKFILL_SQL = f"""
WITH landed AS (
    SELECT asset, {_event_day('timestamp')} AS day FROM history_prices WHERE price IS NOT NULL
    UNION ALL
    SELECT asset, {_event_day('timestamp')} AS day FROM stream_prices WHERE price IS NOT NULL
)
SELECT asset, close AS price, strftime(bar_date, '%Y-%m-%d') || ' 00:00:00' AS timestamp
FROM daily_bars b
WHERE close IS NOT NULL AND NOT isnan(close)
  AND NOT EXISTS (SELECT 1 FROM landed l WHERE l.asset = b.asset AND l.day = b.bar_date)
"""

SENTIMENT_LEAD_LAG_SQL = (
    DAILY_SUMMARY_CTE
    + f"""
, steps AS (
    SELECT asset, row_number() OVER w AS n, round(avg_sentiment, 9) AS sentiment,
           CASE WHEN lag(avg_price) OVER w <> 0 THEN round(avg_price / lag(avg_price) OVER w - 1, 9) END AS change
    FROM summary WHERE asset IS NOT NULL AND execution_date IS NOT NULL
    WINDOW w AS (PARTITION BY asset ORDER BY execution_date)
), paired AS (
    SELECT s.asset, CAST(l.lag AS INTEGER) AS lag, s.sentiment, c.change
    FROM steps s CROSS JOIN (SELECT unnest(range(-5, 6)) AS lag) l
    LEFT JOIN steps c ON c.asset = s.asset AND c.n = s.n + l.lag
)
SELECT asset, lag, count(*) FILTER (sentiment IS NOT NULL AND change IS NOT NULL) AS pairs,
       {_safe_corr('sentiment', 'change')} AS corr
FROM paired GROUP BY asset, lag
"""
)

SENTIMENT_STRATEGY_BACKTEST_SQL = (
    DAILY_SUMMARY_CTE
    + """
, steps AS (
    SELECT asset, execution_date, avg_price,
           CASE WHEN lag(round(avg_sentiment, 9)) OVER w > 0 AND NOT isnan(lag(avg_sentiment) OVER w)
                THEN avg_price / lag(avg_price) OVER w END AS step
    FROM summary
    WHERE asset IS NOT NULL AND execution_date IS NOT NULL AND isfinite(avg_price) AND avg_price > 0
    WINDOW w AS (PARTITION BY asset ORDER BY execution_date)
), grown AS (
    SELECT *, coalesce(product(step) OVER (PARTITION BY asset ORDER BY execution_date), 1.0) AS growth FROM steps
), dropped AS (
    SELECT *, growth / max(growth) OVER (PARTITION BY asset ORDER BY execution_date) AS fallen FROM grown
)
SELECT asset, count(*) AS days, count(step) AS days_held,
       arg_max(avg_price, execution_date) / arg_min(avg_price, execution_date) AS hold_growth,
       arg_max(growth, execution_date) AS strategy_growth, min(fallen) AS worst_drop
FROM dropped GROUP BY asset
"""
)

LIVE_QUOTE_BOARD_SQL = (
    _PRICE_MESSAGES
    + """
, latest AS (
    SELECT asset, price, event_time FROM prices
    WHERE asset IS NOT NULL AND price IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY asset ORDER BY event_time DESC, arrived_at DESC, kafka_partition DESC, msg_offset DESC) = 1
), closed AS (
    SELECT latest.asset, price, event_time, close FROM latest
    LEFT JOIN (SELECT * FROM daily_bars WHERE close <> 0 AND NOT isnan(close)) AS bars
        ON bars.asset = latest.asset AND bar_date < CAST(event_time AS DATE)
    QUALIFY row_number() OVER (PARTITION BY latest.asset ORDER BY bar_date DESC, close DESC) = 1
)
SELECT asset, price AS last_price, event_time AS last_event_time, close AS previous_close,
       (price - close) / abs(close) AS change
FROM closed
"""
)

# Query name -> reference SQL, for every job that has one.
REFERENCE_SQL = {
    "rolling_price_sentiment_corr": ROLLING_PRICE_SENTIMENT_CORR_SQL,
    "asset_corr_report": ASSET_CORR_REPORT_SQL,
    "cross_asset_correlation": CROSS_ASSET_CORRELATION_SQL,
    "sentiment_by_asset_period": SENTIMENT_BY_ASSET_PERIOD_SQL,
    "daily_market_kpis": DAILY_MARKET_KPIS_SQL,
    "daily_sentiment_dedup": DAILY_SENTIMENT_DEDUP_SQL,
    "layer_overlap_days": LAYER_OVERLAP_DAYS_SQL,
    "quote_price_source": QUOTE_PRICE_SOURCE_SQL,
    "daily_bar_returns": DAILY_BAR_RETURNS_SQL,
    "price_history_backfill": PRICE_HISTORY_BACKFILL_SQL,
    "headline_score": HEADLINE_SCORE_SQL,
    "live_price_ingest": LIVE_PRICE_INGEST_SQL,
    "message_quarantine": MESSAGE_QUARANTINE_SQL,
    "late_arrival_days": LATE_ARRIVAL_DAYS_SQL,
    "live_daily_price_stats": LIVE_DAILY_PRICE_STATS_SQL,
    "headline_sightings": HEADLINE_SIGHTINGS_SQL,
    "live_news_ingest": LIVE_NEWS_INGEST_SQL,
    "live_headline_dedup": LIVE_HEADLINE_DEDUP_SQL,
    "live_daily_sentiment": LIVE_DAILY_SENTIMENT_SQL,
    "end_to_end_daily_refresh": END_TO_END_DAILY_REFRESH_SQL,
    "price_sentiment_trend": PRICE_SENTIMENT_TREND_SQL,
    "quarantine_by_reason": QUARANTINE_BY_REASON_SQL,
    "quote_poll_publish": QUOTE_POLL_PUBLISH_SQL,
    "news_poll_publish": NEWS_POLL_PUBLISH_SQL,
    "news_history_backfill": NEWS_HISTORY_BACKFILL_SQL,
    "symbol_case_variants": SYMBOL_CASE_VARIANTS_SQL,
    "headline_price_impact": HEADLINE_PRICE_IMPACT_SQL,
    "headline_word_impact": HEADLINE_WORD_IMPACT_SQL,
    "price_candles": PRICE_CANDLES_SQL,
    "price_gap_backfill": PRICE_GAP_BACKFILL_SQL,
    "sentiment_lead_lag": SENTIMENT_LEAD_LAG_SQL,
    "live_quote_board": LIVE_QUOTE_BOARD_SQL,
    "sentiment_strategy_backtest": SENTIMENT_STRATEGY_BACKTEST_SQL,
}
