"""Row fingerprints for cross-system comparison.

Each value is written as ``<length>:<text>`` and a NULL as ``~``, so moving a NULL between
columns or a delimiter inside a value always changes the encoding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _encode(c: Column) -> Column:
    text = c.cast("string")
    return F.when(c.isNull(), F.lit("~")).otherwise(
        F.concat(F.length(text).cast("string"), F.lit(":"), text)
    )


def encode_values(*cols: str | Column) -> Column:
    parts = [_encode(F.col(c) if isinstance(c, str) else c) for c in cols]
    return F.concat_ws("|", *parts)


def row_fingerprint(*cols: str | Column) -> Column:
    """32-character lower-case hex MD5 over the NULL-safe, length-prefixed encoding."""
    return F.md5(encode_values(*cols))


def fingerprint_number(fingerprint: Column) -> Column:
    """The first 15 hex digits of a fingerprint as ``decimal(38,0)``, for summing."""
    return F.conv(F.substring(fingerprint, 1, 15), 16, 10).cast("decimal(38,0)")
