"""Spark decoding of topic messages equals a plain-Python decoding, message by message."""

import datetime as dt
import json
import re

import pyarrow.parquet as pq
import pytest

from tickwise.operators.feeds import decode_news, decode_prices
from tickwise.schemas import NEWS_FIELDS, PRICE_FIELDS

STRICT = re.compile(
    r"^\d{4}-\d{2}-\d{2}(?: \d{2}:\d{2}:\d{2}(?:\.\d+)?|T\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:Z|[+-]\d{2}:\d{2})?)$"
)


def _py_time(text):
    if text is None or not STRICT.match(text):
        return None
    head, rest = text[:19], text[19:]
    zone = dt.timezone.utc
    m = re.match(r"^(\.\d+)?(Z|[+-]\d{2}:\d{2})?$", rest)
    frac, off = m.group(1) or "", m.group(2)
    if off and off != "Z":
        sign = 1 if off[0] == "+" else -1
        zone = dt.timezone(sign * dt.timedelta(hours=int(off[1:3]), minutes=int(off[4:6])))
    try:
        base = dt.datetime.strptime(head.replace("T", " "), "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    micros = int((frac[1:] + "000000")[:6]) if frac else 0
    instant = base.replace(microsecond=micros, tzinfo=zone).astimezone(dt.timezone.utc)
    return instant.replace(tzinfo=None)


def _py_decode(raw, fields):
    text = raw.decode("utf-8", "replace")
    try:
        obj = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        obj = {}
    out = []
    for name, kind in fields.items():
        v = obj.get(name)
        if kind == "string":
            out.append(v if isinstance(v, str) else None)
        else:
            ok = isinstance(v, (int, float)) and not isinstance(v, bool)
            out.append(float(v) if ok else None)
    ts = out[list(fields).index("timestamp")]
    return tuple(out) + (_py_time(ts),)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "table, fields, decode",
    [("quote_messages", PRICE_FIELDS, decode_prices), ("headline_messages", NEWS_FIELDS, decode_news)],
)
def test_decode_matches_python(spark, data_dir, scale, table, fields, decode):
    path = f"{data_dir}/{scale}/{table}.parquet"
    raw = pq.read_table(path, columns=["kafka_partition", "msg_offset", "value"]).to_pylist()
    expected = {(r["kafka_partition"], r["msg_offset"]): _py_decode(r["value"], fields) for r in raw}
    rows = decode(spark.read.parquet(path), keep=["kafka_partition", "msg_offset"]).collect()
    got = {(r[0], r[1]): tuple(r)[2:] for r in rows}
    assert got.keys() == expected.keys()
    mismatched = [k for k in expected if got[k] != expected[k]]
    assert not mismatched, [(expected[k], got[k]) for k in mismatched[:3]]
