"""Interleaving sources to target weights by Pfair scheduling.

Each source's documents form blocks. A source that should get the share w of
the output releases its block i at slot floor(i / w) and needs it placed by slot
ceil((i + 1) / w). Placing the released block with the earliest deadline in
every slot keeps each source within less than one block of its target at any
point of the output. Weights are taken exactly as they are given.

When a source runs out, the others go on with their weights scaled up and their
targets counted from there: no document is dropped or repeated.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Mapping
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorpace.llm.numbering import number_rows

#: Rows of a block; more where there would be too many blocks to place each on its own.
BLOCK_ROWS = 16
MOST_BLOCKS = 500_000
#: Places of blocks that are looked up together.
CHUNK = 256
#: Without given weights, a source's weight is its row count to this power, so small sources aren't drowned out.
SIZE_POWER = 0.5


def schedule(blocks: Mapping, weights: Mapping) -> Iterator:
    """The source of each slot, until all blocks of all sources are placed."""
    left = {s: n for s, n in blocks.items() if n}
    while left:
        exact = {s: Fraction(weights[s]) for s in left}
        scale = math.lcm(*[w.denominator for w in exact.values()])
        whole = {s: int(w * scale) for s, w in exact.items()}
        total = sum(whole.values())
        # One block of each source is in one of the heaps: released ones by deadline, the others by release.
        ready = [(-(-total // w), rank, s, 0) for rank, (s, w) in enumerate(whole.items())]
        heapq.heapify(ready)
        waiting: list[tuple] = []
        slot, going = 0, True
        while going:
            while waiting and waiting[0][0] <= slot:
                _, rank, s, i = heapq.heappop(waiting)
                heapq.heappush(ready, (-(-(i + 1) * total // whole[s]), rank, s, i))
            _, rank, s, i = heapq.heappop(ready)
            yield s
            heapq.heappush(waiting, ((i + 1) * total // whole[s], rank, s, i + 1))
            left[s] -= 1
            slot += 1
            if not left[s]:
                del left[s]
                going = False


def places(rows: Mapping, weights: Mapping, block_rows: int) -> pd.DataFrame:
    """The first output row of each block: for each source and chunk of its blocks a list."""
    first: dict = {s: [] for s in rows}
    at = 0
    for s in schedule({s: -(-n // block_rows) for s, n in rows.items()}, weights):
        first[s].append(at)
        at += min(block_rows, rows[s] - (len(first[s]) - 1) * block_rows)
    chunks = [(s, i // CHUNK, starts[i:i + CHUNK]) for s, starts in first.items() for i in range(0, len(starts), CHUNK)]
    return pd.DataFrame(chunks, columns=["__source", "__chunk", "__starts"])


def mix(docs: DataFrame, weights: Mapping | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The documents with all their columns and their ``position`` (0, 1, ...) in the mixture.

    ``weights`` has a positive weight for each source; those that it doesn't name get
    the smallest weight given. Without it, weights follow from the row counts. A
    NULL source is a source of its own. The number of sources has to fit in the
    driver, not that of rows. Blocks have ``block_rows`` rows, or more where that would give
    over ``MOST_BLOCKS`` blocks; the last block of a source may be shorter.
    """
    rows = {r["source"]: r["count"] for r in docs.groupBy("source").count().collect()}
    given = weights or {s: n**SIZE_POWER for s, n in rows.items()}
    order = sorted(rows, key=lambda s: (s is None, s))
    weight = {s: given.get(s, min(given.values())) for s in order}
    size = max(block_rows, -(-sum(rows.values()) // MOST_BLOCKS))
    schema = "__source string, __chunk long, __starts array<long>"
    plan = docs.sparkSession.createDataFrame(places({s: rows[s] for s in order}, weight, size), schema)
    keyed = number_rows(docs.withColumn("__text", F.xxhash64("text")), "source", ["doc_id", "__text"], "__number")
    block = F.floor(F.col("__number") / size)
    here = F.col("source").cast("string").eqNullSafe(F.col("__source")) & (F.floor(block / CHUNK) == F.col("__chunk"))
    start = F.get("__starts", F.pmod(block, F.lit(CHUNK)).cast("int"))
    # The plan has a number for each block, at most MOST_BLOCKS and one for each source.
    return keyed.join(F.broadcast(plan), here).select(
        *[keyed[c] for c in docs.columns if c != "position"], (start + F.pmod("__number", F.lit(size))).cast("long").alias("position"))


def in_mixed_order(docs: DataFrame, weights: Mapping | None = None) -> DataFrame:
    """The documents, all columns kept, sorted into the order of the mixture."""
    return mix(docs, weights).orderBy("position").select(*docs.columns)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's id, source and position in a mixture of the sources."""
    return mix(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")).select(
        "doc_id", "source", "position")
