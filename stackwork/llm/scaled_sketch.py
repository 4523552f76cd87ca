"""Document fingerprints that keep a fixed fraction of all shingle hashes.

Every shingle whose hash lies below ``fraction`` of the hash range is kept, so
a long document has a long sketch and a short one a short sketch, and both
hold the same shingles where their texts agree. That makes the estimates of
similarity and containment fair between documents of very different size, and
the sketch of a collection is the union of its documents' sketches. Where no
hash is below the threshold the smallest is kept, so only a text without words
has an empty sketch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _kept(hashes: Column, fraction: float) -> Column:
    limit = int(fraction * 2**64) - 2**63
    low = F.filter(hashes, lambda h: h < F.lit(limit))
    return F.when(F.size(low) > 0, low).otherwise(F.slice(F.array_sort(hashes), 1, 1))


def add_sketches(df: DataFrame, texts: dict[str, str], width: int = 5, fraction: float = 0.25) -> DataFrame:
    """Add a sketch column (sorted array of bigint) for each text column: {sketch: text}.

    Shingles are ``width`` words between white space, in lower case; a shorter
    text is one shingle. Equal texts have equal sketches; a null text has the
    sketch of an empty one.
    """
    for sketch, text in texts.items():
        words, grams = f"{sketch}_words", f"{sketch}_grams"
        split = F.split(F.lower(F.coalesce(df[text], F.lit(""))), r"[\x20\x09-\x0D]+")
        df = df.withColumn(words, F.transform(F.array_remove(split, ""), lambda w: F.xxhash64(w)))
        # each column stands by itself, so that the words are hashed once
        following = ", ".join(f"get({words}, i + {k})" for k in range(1, width))
        df = df.withColumn(grams, F.expr(
            f"slice(transform({words}, (w, i) -> xxhash64(w, {following})), 1, greatest(1, size({words}) - {width - 1}))"))
        df = df.withColumn(sketch, F.array_sort(F.array_distinct(_kept(F.col(grams), fraction)))).drop(words, grams)
    return df


def merged(a: Column, b: Column, fraction: float = 0.25) -> Column:
    """The sketch of two documents taken together."""
    return F.array_sort(_kept(F.array_union(a, b), fraction))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity; 1 for two empty sketches."""
    either = F.size(F.array_union(a, b))
    return F.when(either == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / either)


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of the shingles of ``part`` that ``whole`` holds; 1 for an empty ``part``."""
    return F.when(F.size(part) == 0, 1.0).otherwise(F.size(F.array_intersect(part, whole)) / F.size(part))


def as_text(sketch: Column) -> Column:
    """The sketch as hexadecimal text, 16 digits a hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")
