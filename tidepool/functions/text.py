"""Word tokenizing: lower-case, then cut at runs of anything that is not an
ASCII letter, ASCII digit or underscore.  Accented letters therefore split a
word (``ubicación`` gives ``ubicaci`` and ``n``), as the word-count jobs have
always counted."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate words once the text is lower-cased.
WORD_SEPARATOR = "[^a-z0-9_]+"


def tokens(text: Column, separator: str = WORD_SEPARATOR) -> Column:
    """Array of the non-empty lower-case tokens of ``text`` (null stays null)."""
    return F.filter(F.split(F.lower(text), separator, -1), lambda t: t != "")
