"""Property tests: native expressions against plain-Python statements of the rules."""

import datetime as dt
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tickwise.functions import event_date
from tickwise.operators.sentiment import Lexicon, score_headlines

POLARITY = {"good": 0.7, "bad": -0.7, "déjà": 0.36, "急落": -0.12, "won't": -0.2, "up2": 0.5}
NEGATORS = {"not", "isn't", "never"}
TOKEN = re.compile(r"[\w']+", re.UNICODE)

# Made-up headline fragments: lexicon words in several cases, negators,
# punctuation, digits, apostrophes (straight and typographic) and other scripts.
WORDS = st.sampled_from(
    ["good", "GOOD", "Bad", "bad", "not", "Not", "isn’t", "isn't", "never", "déjà", "DÉJÀ", "急落",
     "won't", "won’t", "up2", "gold", "market", "QVX-USD", "100%", "", "—", "!!", "o'neil", "é"]
)
SEPARATORS = st.sampled_from([" ", "  ", ", ", "-", "/", ": ", "\t", "…"])


def _python_score(title):
    if not title:
        return 0.0
    text = title.lower().replace("’", "'")
    tokens = [t for t in TOKEN.findall(text) if t.replace("_", "")]
    tokens = [piece for t in tokens for piece in t.split("_") if piece]
    hits = []
    for i, token in enumerate(tokens):
        if token in NEGATORS or token not in POLARITY:
            continue
        weight = POLARITY[token]
        if i > 0 and tokens[i - 1] in NEGATORS:
            weight *= -0.5
        hits.append(weight)
    if not hits:
        return 0.0
    return max(-1.0, min(1.0, sum(hits) / len(hits)))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.lists(WORDS, max_size=8), SEPARATORS), min_size=1, max_size=40))
def test_lexicon_score_matches_python(spark, parts):
    titles = [sep.join(words) for words, sep in parts]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(titles)], "i int, title string")
    terms = [(term, value, False) for term, value in POLARITY.items()] + [(term, None, True) for term in NEGATORS]
    lexicon = Lexicon(spark.createDataFrame(terms, "term string, polarity double, is_negator boolean"))
    scored = score_headlines(df, lexicon, out_col="s").collect()
    for row in scored:
        assert math.isclose(row.s, _python_score(titles[row.i]), abs_tol=1e-12), titles[row.i]


DATES = st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2100, 12, 31))
TAILS = st.sampled_from(["", " 10:00:00", "T10:00:00Z", "x", "-01", "T", " ", "10"])


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(DATES, TAILS, st.booleans()), min_size=1, max_size=40))
def test_event_date_matches_python(spark, parts):
    texts = [(" " if lead else "") + d.isoformat() + tail for d, tail, lead in parts]

    def expected(text):
        m = re.match(r"^(\d{4}-\d{2}-\d{2})(?:$|[ T])", text)
        return dt.date.fromisoformat(m.group(1)) if m else None

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    for row in df.select("i", event_date("s").alias("d")).collect():
        assert row.d == expected(texts[row.i]), texts[row.i]
