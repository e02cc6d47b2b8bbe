"""JSON text read strictly: a document counts as a whole or not at all.

``from_json`` alone stops reading where the first value ends, so cut or repeated documents
and text after them pass unnoticed. Here the text is read as a field of an object with
another field behind it; both only arrive if the text is exactly one valid value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _read(text: Column, kind: T.DataType) -> Column:
    schema = T.StructType([T.StructField("value", kind), T.StructField("end", T.IntegerType())])
    return F.from_json(F.concat(F.lit('{"value":'), text, F.lit(',"end":1}')), schema, _OPTIONS)


def json_array(text: Column, element: T.DataType) -> Column:
    """The elements of a JSON array, or null where the text as a whole isn't a valid one."""
    parsed = _read(text, T.ArrayType(element))
    return F.when(parsed["end"] == 1, parsed["value"])


def json_object(text: Column, value: T.DataType) -> Column:
    """The fields of a JSON object as a map in which repeated keys stay, or null where the text isn't a valid one."""
    parsed = _read(text, T.MapType(T.StringType(), value))
    return F.when(parsed["end"] == 1, parsed["value"])


def is_other_json(text: Column, opening: str) -> Column:
    """Whether the text is valid JSON of a kind that doesn't start with ``opening``."""
    valid = _read(text, T.VariantType())["end"] == 1
    return F.coalesce(valid & ~F.ltrim(text).startswith(opening), F.lit(False))
