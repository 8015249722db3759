"""Bottom-k sketches of texts as column expressions.

A sketch holds the ``size`` smallest hashes of a text's shingles of five words, in
order.  Sketches of parts merge into the sketch of the whole, and two sketches
estimate how much the texts have in common and how many distinct shingles they have.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidepool.llm.columns import bound

SKETCH_SIZE = 128
SHINGLE_WORDS = 5


def sketch(text: Column, size: int = SKETCH_SIZE) -> Column:
    """Sorted array of the smallest shingle hashes of ``text``.

    Words are lower-cased runs without white space.  A text with fewer words than a
    shingle has one shingle of all its words; a null or blank text has an empty sketch.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), "")

    def shingles(hashes: Column) -> Column:
        # Past the last word the list gives null, which the hash leaves out.
        each = F.transform(hashes, lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, SHINGLE_WORDS))))
        return F.slice(each, 1, F.greatest(F.size(hashes) - (SHINGLE_WORDS - 1), F.lit(1)))

    return smallest(bound(F.transform(words, lambda w: F.xxhash64(w)), shingles), size)


def smallest(hashes: Column, size: int = SKETCH_SIZE) -> Column:
    """The first ``size`` distinct hashes in order."""
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def merged(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Sketch of two parts together; shingles across the cut are in neither."""
    return smallest(F.concat(a, b), size)


def resemblance(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated Jaccard similarity of the shingle sets, 0 to 1; two empty texts are alike."""
    def share(both: Column) -> Column:
        return F.size(F.array_intersect(both, F.array_intersect(a, b))) / F.size(both)

    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(bound(merged(a, b, size), share))


def distinct_shingles(a: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact while the sketch isn't full."""
    spread = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / spread)


def containment(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of a's shingles that b has too, 0 to 1; an empty text is in every other."""
    common = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, size)))


def as_text(a: Column) -> Column:
    """The sketch as a string of 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")
