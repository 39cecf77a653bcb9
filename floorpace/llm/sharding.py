"""Balanced shards of a corpus by Karmarkar-Karp differencing.

All copies of a text go to the same shard, so groups of equal texts are the
indivisible items. Differencing starts with each group as a partial partition
of its own, then repeatedly combines the two with the largest spread in
opposite order: the fullest part of one meets the emptiest of the other.

The groups are dealt to tasks that each difference their own, and the partial
partitions that come out, one a task, are differenced in turn. That is one of
the orders in which differencing can combine, and leaves a spread of a few
bytes, unless one group is larger than a shard's fair share.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from floorpace.llm.numbering import number_rows
from floorpace.shared import stored

SHARDS = 16
#: Groups of equal texts that one task differences, on average.
TASK_GROUPS = 30_000


def difference(partials: list[list[int]]) -> list[list[int]]:
    """Combine partial partitions, each a list of sizes, into one.

    Returns for each partial partition which final part its parts go to. The
    final parts are ordered by size, the largest first.
    """
    ways = len(partials[0])
    place_of: list[list[int]] = []  # of each node: the rank of each of its parts, by size
    merged: list[tuple[int, int]] = []  # the two nodes behind each node after the given ones

    def ranked(sizes: list[int]) -> tuple[int, int, list[int]]:
        order = sorted(range(ways), key=sizes.__getitem__, reverse=True)
        places = [0] * ways
        for rank, way in enumerate(order):
            places[way] = rank
        place_of.append(places)
        return sizes[order[-1]] - sizes[order[0]], len(place_of) - 1, [sizes[w] for w in order]

    heap = [ranked(p) for p in partials]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, a, wide = heapq.heappop(heap)
        _, b, other = heap[0]
        merged.append((a, b))
        heapq.heapreplace(heap, ranked([x + y for x, y in zip(wide, reversed(other), strict=True)]))
    # From the last merge down: the final part of each place of each node.
    final = {heap[0][1]: list(range(ways))}
    for node in range(len(place_of) - 1, len(partials) - 1, -1):
        own, places = final.pop(node), place_of[node]
        a, b = merged[node - len(partials)]
        final[a] = [own[places[w]] for w in range(ways)]
        final[b] = [own[places[ways - 1 - w]] for w in range(ways)]
    return [[final[n][place_of[n][w]] for w in range(ways)] for n in range(len(partials))]


def text_key(text: Column) -> Column:
    """Equal for equal texts; NULL counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def text_bytes(text: Column) -> Column:
    """A row's size: its text in UTF-8 and one byte for its end."""
    return (F.octet_length(F.coalesce(text, F.lit(""))) + 1).cast("long")


def balance(groups: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Assign each group to a shard: ``groups`` has text_key and size; returns text_key and shard.

    An empty table gives an empty result.
    """
    spark = groups.sparkSession
    tasks = max(1, groups.count() // TASK_GROUPS)

    def part(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["size", "text_key"], ascending=[False, True], ignore_index=True)
        sizes = pdf["size"].tolist()
        ways = difference([[s] + [0] * (shards - 1) for s in sizes])
        return pdf.assign(way=[w[0] for w in ways])[["task", "text_key", "size", "way"]]

    dealt = groups.select(F.pmod(F.xxhash64("text_key"), F.lit(tasks)).cast("int").alias("task"), "text_key", "size")
    partial = stored(dealt.groupBy("task").applyInPandas(part, "task int, text_key binary, size long, way int"), "shards")
    # A row for each task and part: a summary, not the groups.
    sums: dict[int, list[int]] = {}
    for r in partial.groupBy("task", "way").agg(F.sum("size").alias("size")).collect():
        sums.setdefault(r.task, [0] * shards)[r.way] = r["size"]
    order = sorted(sums)
    final = difference([sums[t] for t in order]) if order else []
    rows = [(t, w, f[w]) for t, f in zip(order, final, strict=True) for w in range(shards)]
    places = spark.createDataFrame(rows, "task int, way int, shard int")
    return partial.join(places, ["task", "way"]).select("text_key", "shard")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Put every row into a shard and number the rows of each shard.

    Returns doc_id, size (bytes of the text plus 1), text_crc32, law (what is
    balanced: ``bytes``), shard, slot (0, 1, ... in each shard) and grown_shard
    (NULL: the layout isn't kept when a shard is added). NULL texts count as
    empty; repeated rows get slots of their own.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select("doc_id", text_bytes(text).alias("size"), F.crc32(text).alias("text_crc32"),
                              text_key(text).alias("text_key")), "rows")
    placed = balance(rows.groupBy("text_key").agg(F.sum("size").alias("size")), shards)
    placed = stored(rows.join(placed, "text_key").drop("text_key"), "placed")
    return number_rows(placed, "shard", ["doc_id", "text_crc32"], "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def with_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The documents with all their columns and the shard of each, as ``shard``."""
    placed = balance(docs.groupBy(text_key(F.col("text")).alias("text_key")).agg(F.sum(text_bytes(F.col("text"))).alias("size")), shards)
    placed = placed.withColumnsRenamed({"text_key": "__key", "shard": "__shard"})
    keep = [docs[c] for c in docs.columns if c != "shard"]
    return docs.join(placed, text_key(docs["text"]) == placed["__key"]).select(*keep, F.col("__shard").alias("shard"))


def with_slots(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The documents with all their columns, the ``shard`` of each and its ``slot`` (0, 1, ...) there.

    The slots of a shard follow the order of ``docs``, which the rows themselves
    lose on their way: that of the files' names and the rows in them or, where
    ``docs`` isn't read from files, of its partitions.
    """
    keep = [c for c in docs.columns if c not in ("shard", "slot")]
    try:
        docs = docs.select(*keep, F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row"))
    except AnalysisException:
        docs = stored(docs.select(*keep, F.spark_partition_id().alias("__file"), F.monotonically_increasing_id().alias("__row")), "ordered")
    rows = docs.select("__file", "__row", text_key(F.col("text")).alias("text_key"), text_bytes(F.col("text")).alias("size"))
    placed = balance(rows.groupBy("text_key").agg(F.sum("size").alias("size")), shards)
    placed = stored(rows.join(placed, "text_key").select("__file", "__row", "shard"), "placed")
    # A longer name of the same table has a larger number.
    in_order = [F.length(F.col("__file").cast("string")), F.col("__file")]
    before = W.partitionBy("shard").orderBy(*in_order).rowsBetween(W.unboundedPreceding, -1)
    shift = placed.groupBy("shard", "__file").agg(F.count("*").alias("n")).select(
        "shard", "__file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    nth = F.row_number().over(W.partitionBy("shard", "__file").orderBy("__row"))
    slots = placed.withColumn("nth", nth).join(shift, ["shard", "__file"]).select(
        "__file", "__row", "shard", (F.col("before") + F.col("nth") - 1).cast("long").alias("slot"))
    return docs.join(slots, ["__file", "__row"]).select(*keep, "shard", "slot")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder with its shard and slot."""
    return shard_documents(spark.read.parquet(f"{folder}/documents.parquet"))
