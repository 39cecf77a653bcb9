"""Near-duplicate documents by Order MinHash and banded alignment.

A text is the sequence of its five-word shingles, each labelled with how often
it occurred before. A sketch takes the few shingles that a random hash ranks
lowest and keeps them in text order, so two texts share it only if they hold
the same shingles in the same order: unlike a plain MinHash it follows edit
similarity. Texts that share one of several sketches are candidates, which an
alignment of the two sequences then verifies. A link needs a similarity of 0.8:
shingles that the alignment matches, over all shingles of both texts.

Equal texts are one node, so groups of copies cost nothing here. A sketch that
many texts share doesn't make all pairs of them: each text meets the texts of
that group whose sketches meet the most others, that is those nearest to the
group's common origin. Groups found apart are then compared again through other
members until a pass finds no new link. What is then still apart within a shared
sketch is joined on its rarest shingles: two texts of the needed similarity have
at least one of them in common, so no link between those texts is missed.

NULL and empty texts equal each other. Texts of fewer than five words have one
shingle of all their words. Case and punctuation don't count.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from floorpace.llm.components import components
from floorpace.shared import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Sketches of a text, and shingles in each. At a similarity of 0.8 a sketch agrees
#: with a chance of about 0.8**5 = 0.33, so all of them differ for 1 pair in 15,000.
SKETCHES, SKETCH_SHINGLES = 24, 5
#: Texts of up to so many shingles also have sketches of all their shingles and of all but one.
#: Two such texts at a similarity of 0.8 differ by one shingle on either side at most, so they share one.
SHORT_SHINGLES = 9
#: Texts of a group that all others of it are compared with, for each sketch and pass.
CENTRES = 2

_WORD = re.compile(r"\w+")
_SEEDS = np.random.default_rng(20).integers(1, 2**63, SKETCHES, dtype=np.uint64) | np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values, as the finaliser of a hash function does."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def labelled_shingles(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash for each shingle of a text and its occurrence number, in text order: no value comes twice."""
    words = np.array([crc32(w.encode()) for w in _WORD.findall((text or "").lower())], dtype=np.uint64)
    if not len(words):
        return words
    n = max(1, len(words) - width + 1)
    h = np.zeros(n, dtype=np.uint64)
    for i in range(min(width, len(words))):
        h = _mix(h + words[i:i + n] + np.uint64(i + 1))
    order = np.argsort(h, kind="stable")
    ranked = h[order]
    first = np.concatenate(([True], ranked[1:] != ranked[:-1]))
    if not first.all():
        starts = np.flatnonzero(first)
        nth = np.arange(n) - np.repeat(starts, np.diff(np.append(starts, n)))
        h[order] = np.where(nth > 0, _mix(ranked + nth.astype(np.uint64)), ranked)
    return h


def _in_order(seeds: np.ndarray, chosen: np.ndarray) -> list[int]:
    """A signed 64-bit hash for each row of ``chosen``, a table of shingles in text order."""
    out = seeds.copy()
    for column in chosen.T:
        out = _mix(out * np.uint64(31) + column)
    return out.view(np.int64).tolist()


def sketches(shingles: np.ndarray) -> list[int]:
    """The Order MinHash sketches of a text, each hashed to one signed 64-bit value."""
    n = len(shingles)
    if n > SKETCH_SHINGLES:
        ranks = _mix(shingles[None, :] * _SEEDS[:, None])
        lowest = np.sort(np.argpartition(ranks, SKETCH_SHINGLES - 1, axis=1)[:, :SKETCH_SHINGLES], axis=1)
    else:
        lowest = np.tile(np.arange(n), (SKETCHES, 1))
    found = _in_order(_SEEDS, shingles[lowest])
    if n <= SHORT_SHINGLES:
        found += _in_order(_SEEDS[:1], shingles[None, :])
        if n >= 1 / (1 - SIMILARITY) - 1e-6:  # a shorter text isn't similar to one with a shingle less
            places = np.arange(n - 1)
            found += _in_order(np.repeat(_SEEDS[:1], n), shingles[places + (places >= np.arange(n)[:, None])])
    return found


def similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Matched shingles of the best alignment of two texts, over all shingles of both.

    Only matches within a band around the diagonal count; it is as wide as two
    texts of the ``least`` similarity can be shifted against each other. Since no
    value comes twice in a text, the best alignment is a longest ascending run of
    places.
    """
    total = len(a) + len(b)
    if not total:
        return 1.0
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(at_a - at_b) <= (1 - least) / (1 + least) * total + 1
    if near.sum() < least / (1 + least) * total - 1:
        return 0.0
    at_b = at_b[near][np.argsort(at_a[near])]
    matched = len(at_b)
    if np.any(np.diff(at_b) < 0):
        tails: list[int] = []
        for x in at_b.tolist():
            k = bisect_left(tails, x)
            tails[k:k + 1] = [x]
        matched = len(tails)
    return matched / (total - matched)


def _sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen: set[bytes] = set()
    for pdf in batches:
        nodes, values = [], []
        for node, text in zip(pdf["node"], pdf["text"], strict=True):
            if node in seen:
                continue
            seen.add(node)
            if len(shingles := labelled_shingles(text)):
                nodes.append(node)
                values.append(sketches(shingles))
        if len(seen) > 500_000:  # copies that come later are dropped after the shuffle
            seen.clear()
        yield pd.DataFrame({"node": nodes, "sketches": values})


def _verified(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        kept, last, own = [], None, None
        for a, text_a, text_b in zip(pdf["a"], pdf["text_a"], pdf["text_b"], strict=True):
            if a != last:
                last, own = a, labelled_shingles(text_a)
            kept.append(similarity(own, labelled_shingles(text_b)) >= SIMILARITY)
        yield pdf.loc[kept, ["a", "b"]]


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs a, b whose texts are similar enough."""
    pairs = (pairs.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
             .join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a"))
    return stored(pairs.select("a", "b", "text_a", "text_b").mapInPandas(_verified, "a binary, b binary"), "pairs")


def _listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        found = [labelled_shingles(t).view(np.int64) for t in pdf["text"]]
        yield pd.DataFrame({"node": pdf["node"], "component": pdf["component"], "size": [len(f) for f in found], "shingles": found})


def _apart(component: DataFrame, texts: DataFrame) -> DataFrame:
    """All pairs that can be links among texts that share a sketch with a text of another component.

    ``component`` has sketch, node and component. Shingles are ranked from the
    rarest to the most common. A text of n shingles can only be linked to a longer
    one if they share one of its first n - 2sn/(1+s) + 1 shingles, s being the
    similarity, and the longer one has it among its first n - sn + 1.
    """
    # In a group of two, both have been compared.
    groups = component.groupBy("sketch").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
    nodes = component.join(groups.filter("low != high and n > 2"), "sketch").select("node", "component").distinct()
    listed = texts.join(nodes, "node").select("node", "component", "text").mapInPandas(
        _listed, "node binary, component binary, size int, shingles array<long>")
    found = stored(listed, "listed").select("node", "component", "size", F.explode("shingles").alias("shingle"))
    common = found.groupBy("shingle").agg(F.count("*").alias("texts")).filter("texts > 1")
    own = W.partitionBy("node")
    # The shingles of one text alone rank before all others.
    rank = F.col("size") - F.count("*").over(own) + F.row_number().over(own.orderBy("texts", "shingle"))
    least = lambda share: F.ceil(F.col("size") * share - 1e-6)
    ranked = found.join(common, "shingle").withColumn("rank", rank).filter(
        F.col("rank") <= F.col("size") - least(SIMILARITY) + 1).select("shingle", "component", "node", "size", "rank")
    longer = stored(ranked, "ranked")
    shorter = longer.filter(F.col("rank") <= F.col("size") - least(2 * SIMILARITY / (1 + SIMILARITY)) + 1)
    # Components meet first, so the pairs inside a large one are never made, nor those of two whose sizes and ranks rule out a link.
    span = lambda df: df.groupBy("shingle", "component").agg(
        F.min("size").alias("least"), F.max("size").alias("most"), F.max(F.col("size") - F.col("rank")).alias("room"))
    x, y = span(shorter).alias("x"), span(longer).withColumnRenamed("component", "other").alias("y")
    possible = (F.least("x.room", "y.room") + 1 >= (F.col("x.least") + F.col("y.least")) * (SIMILARITY / (1 + SIMILARITY)) - 1e-6) & (
        F.col("x.most") >= F.col("y.least") * SIMILARITY - 1e-6) & (F.col("x.least") <= F.col("y.most"))
    met = x.join(y, "shingle").filter((F.col("component") != F.col("other")) & possible).select("shingle", "component", "other")
    a = shorter.select("shingle", "component", F.col("node").alias("node_a"), F.col("size").alias("size_a"), F.col("rank").alias("rank_a"))
    b = longer.select("shingle", F.col("component").alias("other"), F.col("node").alias("node_b"), F.col("size").alias("size_b"),
                      F.col("rank").alias("rank_b"))
    # The first shingle that two texts share leaves room for enough others after it.
    room = F.least(F.col("size_a") - F.col("rank_a"), F.col("size_b") - F.col("rank_b")) + 1
    enough = room >= (F.col("size_a") + F.col("size_b")) * (SIMILARITY / (1 + SIMILARITY)) - 1e-6
    return (met.join(a, ["shingle", "component"]).join(b, ["shingle", "other"]).filter((F.col("size_a") <= F.col("size_b")) & enough)
            .select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct())


def _candidates(shared: DataFrame, salt: int) -> DataFrame:
    """Pairs of each node and its groups' centres; ``shared`` has sketch, node, weight and component."""
    side = F.pmod(F.xxhash64("node", "sketch", F.lit(salt)), F.lit(CENTRES))
    centre = [F.max(F.when(side == i, F.struct("weight", "node", "component"))).alias(f"c{i}") for i in range(CENTRES)]
    met = shared.join(shared.groupBy("sketch").agg(*centre), "sketch").select(
        "node", "component", F.explode(F.array(*[f"c{i}" for i in range(CENTRES)])).alias("c"))
    return (met.filter(F.col("c").isNotNull() & (F.col("c.component") != F.col("component")))
            .select(F.least("node", "c.node").alias("a"), F.greatest("node", "c.node").alias("b")).distinct())


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The class of near-duplicates of each row of ``docs``.

    Returns doc_id, text_key (equal for equal texts), class_id (the smallest
    doc_id of the class), class_key (the text_key of its first text) and
    class_rows. Rows alone in their class have class_rows 1.
    """
    node = F.unhex(F.md5(F.coalesce("text", F.lit(""))))
    rows = docs.select("doc_id", "text", node.alias("node"))
    flat = (rows.select("node", "text").mapInPandas(_sketched, "node binary, sketches array<long>")
            .select("node", F.explode("sketches").alias("sketch")).distinct())
    found = stored(flat, "sketches")
    groups = found.groupBy("sketch").agg(F.count("*").alias("size")).filter("size > 1")
    shared = found.join(groups, "sketch")
    weights = shared.groupBy("node").agg(F.sum("size").alias("weight"))
    shared = stored(shared.select("sketch", "node").join(weights, "node"), "shared")
    texts = stored(rows.select("node", "text").join(weights.select("node"), "node", "left_semi").dropDuplicates(["node"]), "texts")
    links = classes = None
    salt = 0
    while True:
        component = shared.withColumn("component", F.col("node")) if classes is None else shared.join(
            classes.withColumnRenamed("component", "found"), "node", "left").select(
            "sketch", "node", "weight", F.coalesce("found", "node").alias("component"))
        new = _links(_candidates(component, salt), texts)
        if salt and new.isEmpty():
            new = _links(_apart(component, texts), texts)
            if not new.isEmpty():
                classes = components(links.unionByName(new))
            break
        links = new if links is None else links.unionByName(new)
        classes = components(links)
        salt += 1
    own = docs.select("doc_id", node.alias("text_key"))
    named = own.join(classes.withColumnRenamed("node", "text_key"), "text_key", "left").select(
        "doc_id", "text_key", F.coalesce("component", "text_key").alias("class_key"))
    ids = named.groupBy("class_key").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_rows"))
    return named.join(ids, "class_key").select("doc_id", "text_key", "class_id", "class_key", "class_rows")


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """The documents with all their columns, one for each class of near-duplicates: that of the smallest doc_id.

    Of rows that also repeat the doc_id, one stays.
    """
    found = near_duplicates(docs)
    kept = found.groupBy("class_key").agg(F.min(F.struct("doc_id", "text_key")).alias("k")).select(
        F.col("k.doc_id").alias("__id"), F.col("k.text_key").alias("__key"))
    key = F.unhex(F.md5(F.coalesce(docs["text"], F.lit(""))))
    first = docs.join(kept, docs["doc_id"].eqNullSafe(kept["__id"]) & (key == kept["__key"]), "left_semi")
    repeated = first.groupBy("doc_id").count().filter("count > 1").select(F.col("doc_id").alias("__id"))
    if repeated.isEmpty():
        return first
    again = docs["doc_id"].eqNullSafe(repeated["__id"])
    return first.join(repeated, again, "left_anti").unionByName(
        first.join(repeated, again, "left_semi").dropDuplicates(["doc_id", "text"]))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder with its class of near-duplicates."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "class_id", "class_rows")
