"""Record headers: an ordered list of (key, value) pairs whose keys may repeat."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def last_header(headers: Column, name: str) -> Column:
    """Value of the last header named exactly ``name`` as UTF-8 text, or null.

    Malformed UTF-8 bytes are replaced by U+FFFD.
    """
    matching = F.filter(headers, lambda h: h["key"] == F.lit(name))
    value = F.try_element_at(matching, F.lit(-1))["value"]
    return F.make_valid_utf8(value.cast("string"))
