"""Splitting text the way line-oriented producers do, as Column expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_keep_inner(col: Column | str, sep: str) -> Column:
    """Split on a literal one-character separator, dropping trailing empty fields only.

    Leading and inner empty fields stay. An empty text gives one empty field;
    a text made only of separators gives no field. This matches the usual
    behaviour of line-oriented producers that split records on a separator.
    """
    c = F.col(col) if isinstance(col, str) else col
    if len(sep) != 1:
        raise ValueError("separator must be one character")
    quoted = re.escape(sep)
    stripped = F.rtrim(c, F.lit(sep))
    return (
        F.when(c.isNull(), F.lit(None))
        .when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, quoted, -1))
    )


def ascii_words(col: Column | str) -> Column:
    """Maximal runs of characters other than ASCII white space (space, tab, LF, CR, FF, VT)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.filter(F.split(c, r"[ \t\n\r\f\u000B]+", -1), lambda w: w != "")


def ascii_upper(col: Column | str) -> Column:
    """Upper-case ASCII letters only; every other character is left as it is."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
