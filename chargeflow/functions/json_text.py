"""Strict reading of JSON objects held in a text column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_object(text: Column, fields: str) -> Column:
    """The named ``fields`` (DDL) of a text that is exactly one JSON object; else NULL.

    Spark's parser stops after the first value and ignores what follows. So the text must be one
    element when it stands alone in an array, and the first of two when another one follows: a
    text that closes the array itself fails one of the two. A field of the wrong type is NULL.
    """
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(",null]")), f"array<struct<{fields}>>", _STRICT)
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    # Naming the pair twice would parse the text twice; a lambda's argument is computed once.
    first = F.transform(F.array(pair), lambda p: F.when(F.size(p) == 2, p[0]))[0]
    return F.when(alone == 1, first)


def is_json_object(text: Column) -> Column:
    """Whether the text is exactly one JSON object; false for NULL."""
    return json_object(text, "`` string").isNotNull()
