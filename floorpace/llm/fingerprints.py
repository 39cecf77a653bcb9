"""Bottom-k sketches of documents: mergeable fingerprints of their word shingles.

A fingerprint keeps the ``size`` smallest distinct hashes of a text's five-word
shingles. The smallest hashes of a union are among the smallest of its parts,
so fingerprints of parts merge into that of the whole, and two fingerprints
estimate how much the texts behind them share. While a text has fewer distinct
shingles than ``size``, every figure is exact. Everything here is a Spark
expression.

NULL and empty texts have no shingles and an empty fingerprint: two of them are
alike (1.0), one of them and any other text are not (0.0). Texts of fewer than
five words have a single shingle of all their words. Case and punctuation don't
count.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorpace.llm.shingles import let, shingles

SIZE = 128
SHINGLE_WORDS = 5
#: Rows whose sketches meet in one task at most, on average, while a group is merged.
MERGE_FAN_IN = 1000



def fingerprint(text: Column, size: int = SIZE, width: int = SHINGLE_WORDS) -> Column:
    """The bottom-k sketch of a text, as an ascending array of hashes."""
    return F.slice(F.sort_array(F.array_distinct(shingles(text, width))), 1, size)


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """The fingerprint of two texts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def merge_groups(df: DataFrame, by: list[str], sketch: str, size: int = SIZE) -> DataFrame:
    """One merged fingerprint for each group, for groups of any size.

    Each pass merges about ``MERGE_FAN_IN`` rows of a group at a time, spread by
    a random-like part number, until every group is one row; a group that holds
    most rows is thus merged by many tasks.
    """
    rows = df.count()
    part, merged = "__part", df.select(*by, F.col(sketch).alias(sketch))
    while True:
        parts = max(1, rows // MERGE_FAN_IN)
        merged = (merged.withColumn(part, F.pmod(F.xxhash64(sketch), F.lit(parts)))
                  .groupBy(*by, part)
                  .agg(F.slice(F.sort_array(F.array_distinct(F.flatten(F.collect_set(sketch)))), 1, size).alias(sketch))
                  .drop(part))
        if parts == 1:
            return merged
        rows = parts


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of distinct shingles that two texts have in common (Jaccard), 0 to 1."""
    return let(merge(a, b, size), lambda both: F.when(F.size(both) == 0, F.lit(1.0)).otherwise(
        F.size(F.array_intersect(both, F.array_intersect(a, b))) / F.size(both)))


def distinct_shingles(sketch: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact while the sketch isn't full."""
    span = (F.element_at(sketch, -1).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(sketch) < size, F.size(sketch).cast("double")).otherwise((size - 1) / span)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's distinct shingles that the second has too, 0 to 1."""
    common = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), common / distinct_shingles(a, size)))


def as_text(sketch: Column) -> Column:
    """A fingerprint as a string of 16 hexadecimal digits a hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def from_text(sketch: Column) -> Column:
    """The fingerprint that :func:`as_text` wrote."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(sketch), F.lit(1)), F.lit(16))
    # conv() gives the unsigned value; as a decimal it wraps back to the signed one.
    unsigned = F.transform(starts, lambda i: F.conv(F.substr(sketch, i, F.lit(16)), 16, 10).cast("decimal(20,0)"))
    half = F.lit(Decimal(2**63))
    return F.when(F.length(sketch) == 0, F.array().cast("array<bigint>")).otherwise(F.transform(
        unsigned, lambda v: F.when(v < half, v).otherwise(v - half - half).cast("bigint")))


def compare_versions(texts: DataFrame) -> DataFrame:
    """Fingerprints of documents and of their edited versions, and how alike they are.

    ``texts`` has doc_id, text, edited_text and next_text. Returns, for each
    row, doc_id, n_chars (code points), edited_sha256, both fingerprints as
    text, near_edited (document against edited version) and near_next (against
    next_text), and the estimated number of distinct shingles.
    """
    full = lambda c: F.coalesce(F.col(c), F.lit(""))
    sketched = texts.select(
        "doc_id", F.length(full("text")).cast("long").alias("n_chars"),
        F.sha2(full("edited_text"), 256).alias("edited_sha256"),
        fingerprint(F.col("text")).alias("own"), fingerprint(F.col("edited_text")).alias("edited"),
        fingerprint(F.col("next_text")).alias("following"))
    return sketched.select(
        "doc_id", "n_chars", "edited_sha256",
        as_text(F.col("own")).alias("fingerprint"), as_text(F.col("edited")).alias("edited_fingerprint"),
        resemblance(F.col("own"), F.col("edited")).alias("near_edited"),
        resemblance(F.col("own"), F.col("following")).alias("near_next"),
        distinct_shingles(F.col("own")).alias("distinct_shingles"))
