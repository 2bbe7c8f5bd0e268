"""Big-endian two's-complement integers in binary columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_signed(b: Column, width: int) -> Column:
    """Read ``b`` (exactly ``width`` bytes, big-endian) as a signed integer (long).

    Returns null when ``b`` is null or has another length.
    """
    unsigned = F.conv(F.hex(b), 16, 10).cast("decimal(20,0)")
    half = 1 << (8 * width - 1)
    signed = F.when(unsigned >= F.lit(half), unsigned - F.lit(1 << (8 * width))).otherwise(unsigned)
    return F.when(F.length(b) == width, signed.cast("long"))


def encode_long(n: Column) -> Column:
    """Write a long as 8 bytes, big-endian two's complement."""
    return F.unhex(F.lpad(F.hex(n.cast("long")), 16, "0"))


def schema_prefix(schema_id: int) -> Column:
    """The 5-byte registry prefix: a zero byte, then the schema id as 4 big-endian bytes."""
    return F.unhex(F.lit("00" + format(schema_id, "08X")))
