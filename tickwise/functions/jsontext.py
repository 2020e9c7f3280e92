"""Decode JSON message text against a fixed set of fields.

A value that is not one complete JSON object gives every field NULL.  A field
that is missing, JSON null or of another JSON type is NULL; a JSON integer is
a valid number.  Strings keep case, spacing and Unicode, with escapes decoded.

Parsing goes through Spark's VARIANT type, which records each value's JSON
type, so a number is never read from a string and a string never from an
object.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT"]


# The text is parsed as the first of two array elements.  Text that goes on after
# its object either breaks the array or moves this mark from its place.
_END = "tickwise: here ends the text of the message"


def parse_object(text: Column) -> Column:
    """VARIANT of ``text`` when it is exactly one JSON object, else NULL.

    Of repeated keys the last counts, if the session has
    ``spark.sql.variant.allowDuplicateKeys`` on, as the jobs here set it.
    """
    held = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    parsed = F.variant_get(held, "$[0]", "variant")
    whole = F.try_variant_get(held, "$[1]", "string") == _END
    return F.when(whole & F.schema_of_variant(parsed).startswith("OBJECT"), parsed)


def _path(name: str) -> str:
    return "$['" + name.replace("'", "\\'") + "']"


def json_field(obj: Column, name: str, kind: str) -> Column:
    """Field ``name`` of a parsed object, NULL unless its JSON type is ``kind``.

    ``kind`` is ``"string"`` or ``"number"`` (read as double).
    """
    value = F.variant_get(obj, _path(name), "variant")
    json_type = F.schema_of_variant(value)
    if kind == "string":
        return F.when(json_type == "STRING", F.variant_get(value, "$", "string"))
    if kind == "number":
        numeric = json_type.isin(_NUMERIC_TYPES) | json_type.startswith("DECIMAL")
        return F.when(numeric, F.try_variant_get(value, "$", "double"))
    raise ValueError(f"unknown JSON field kind: {kind}")


def decode_fields(text: Column, fields: Mapping[str, str]) -> list[Column]:
    """One column per field of ``fields`` (name -> kind), aliased by name."""
    obj = parse_object(text)
    return [json_field(obj, name, kind).alias(name) for name, kind in fields.items()]
