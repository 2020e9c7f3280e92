"""Headline tokens as a native column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TOKEN = r"[\p{L}\p{M}\p{N}']+"
_TYPOGRAPHIC_APOSTROPHE = "’"


def tokenize(title: Column | str) -> Column:
    """Array of lower-cased tokens of ``title`` (NULL for a NULL title)."""
    title = F.col(title) if isinstance(title, str) else title
    text = F.replace(F.lower(title), F.lit(_TYPOGRAPHIC_APOSTROPHE), F.lit("'"))
    return F.regexp_extract_all(text, F.lit(_TOKEN), F.lit(0))
