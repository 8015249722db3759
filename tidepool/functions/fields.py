"""Delimited-line parsing with the semantics of a plain ``String.split`` on a
literal separator: fields are cut at every separator, trailing empty fields
vanish, nothing is trimmed or unquoted.

Spark's ``split`` keeps trailing empty fields and its casts trim spaces, so
both are adjusted here: trailing separators are stripped before splitting and
integers are checked against a strict pattern before the cast.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and ASCII digits only; \A and \z so a trailing newline fails.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def split_fields(line: Column, sep: str) -> Column:
    """Split ``line`` on every occurrence of the literal ``sep``.

    Trailing empty fields are dropped, so ``"u,a,"`` gives two fields and
    ``"1,,7"`` three.  An empty line gives one empty field.
    """
    if len(sep) != 1:
        raise ValueError("the separator must be one character")
    stripped = F.rtrim(line, F.lit(sep))
    return F.split(stripped, re.escape(sep), -1)


def field(fields: Column, index: int) -> Column:
    """The 0-based ``index``-th field, or null when there are fewer."""
    return F.get(fields, F.lit(index))


def strict_long(text: Column) -> Column:
    """Parse a 64-bit integer: sign plus ASCII digits, no spaces, no decimals.

    Null when the text does not match or overflows.
    """
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def strict_int(text: Column) -> Column:
    """Parse a 32-bit integer with the rules of :func:`strict_long`."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))
