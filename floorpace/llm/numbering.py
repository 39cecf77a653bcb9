"""Gapless row numbers inside groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Rows that are numbered in one task, on average.
PART_ROWS = 20_000


def number_rows(df: DataFrame, group: str, key: list[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, ... without gaps inside each ``group``.

    ``key`` tells rows apart; rows with equal keys are numbered in any order.
    A group is cut into parts by a hash of the key. Parts are numbered by
    separate tasks and then shifted by the sizes of the parts before, so a group
    that holds most rows is no larger a task than any other. ``df`` is read
    twice: cut its lineage first where it is costly.
    """
    parts = max(1, df.count() // PART_ROWS)
    cut = df.withColumn("__part", F.pmod(F.xxhash64(*key), F.lit(parts)))
    sizes = cut.groupBy(group, "__part").agg(F.count("*").alias("__n"))
    before = W.partitionBy(group).orderBy("__part").rowsBetween(W.unboundedPreceding, -1)
    shift = sizes.select(F.col(group).alias("__group"), F.col("__part").alias("__p"),
                         F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    numbered = cut.withColumn("__row", F.row_number().over(W.partitionBy(group, "__part").orderBy(*key)))
    joined = numbered.join(shift, numbered[group].eqNullSafe(shift["__group"]) & (numbered["__part"] == shift["__p"]))
    return joined.withColumn(name, (F.col("__row") - 1 + F.col("__before")).cast("long")).select(*df.columns, name)
