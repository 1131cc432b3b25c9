"""The 32-bit polynomial string hash used by JVM platforms, as a Column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _utf16_units(col: Column) -> Column:
    """Array of the UTF-16 code units of a string, as integers."""
    hex_units = F.hex(F.encode(col, "UTF-16BE"))
    n_units = (F.length(hex_units) / 4).cast("int")
    return F.transform(
        F.sequence(F.lit(0), n_units - 1),
        lambda i: F.conv(F.substring(hex_units, i * 4 + 1, 4), 16, 10).cast("bigint"),
    )


def string_hash32(col: Column | str) -> Column:
    """s[0]*31^(n-1) + ... + s[n-1] over UTF-16 code units, wrapped to a signed 32-bit int.

    Runs inside the JVM: the string is encoded to UTF-16, folded with
    ``aggregate`` modulo 2^32, then mapped to the signed range. The empty
    string gives 0 and NULL gives NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    units = F.when(F.length(c) > 0, _utf16_units(c)).otherwise(F.array().cast("array<bigint>"))
    folded = F.aggregate(units, F.lit(0).cast("bigint"), lambda acc, u: F.pmod(acc * 31 + u, F.lit(4294967296)))
    signed = F.when(folded >= 2147483648, folded - 4294967296).otherwise(folded)
    return F.when(c.isNotNull(), signed.cast("int"))
