"""Exact duplicates of whole texts, found in radix tries.

Texts are dealt to tasks by ranges of their first characters. A prefix that very
many texts share would overload one task, so it is lengthened until few enough
share it: each text has a prefix of its own length. A task inserts its texts into a
compressed trie, whose terminals hold the smallest id, and reads from there which
texts are copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floorpace.shared import stored

#: Characters of the shortest prefix; each longer one has four times as many.
PREFIX_CHARS, STEP = 16, 4
#: Bytes of text for one task, on average, and at most for one prefix where a longer one can still tell texts apart.
TASK_BYTES = 32_000_000


class Node:
    """A run of characters; ``least`` is the smallest key of the texts that end here."""

    __slots__ = ("children", "label", "least")

    def __init__(self, label: str):
        self.label = label
        self.children: dict[str, Node] = {}
        self.least: int | None = None

    def split(self, size: int) -> Node:
        """Put a new node for the first ``size`` characters above this one."""
        above = Node(self.label[:size])
        self.label = self.label[size:]
        above.children[self.label[0]] = self
        return above


def shared_length(label: str, text: str, at: int) -> int:
    """How many characters of ``label`` stand at ``at`` in ``text``."""
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(label[low:middle], at + low):
            low = middle
        else:
            high = middle - 1
    return low


class TextTrie:
    """A compressed trie of whole texts."""

    def __init__(self):
        self.root = Node("")

    def insert(self, text: str, key: int | None) -> Node:
        """Add a text; its terminal keeps the smallest key given so far (None is no key)."""
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = Node(text[at:])
            elif not text.startswith(child.label, at):
                child = node.children[text[at]] = child.split(shared_length(child.label, text, at))
            node, at = child, at + len(child.label)
        if key is not None and (node.least is None or key < node.least):
            node.least = key
        return node


class FirstCopies:
    """Tells copies that a task has seen with a smaller key, so that a text's copies leave a task a few times at most."""

    def __init__(self):
        self.least: dict[bytes, int] = {}

    def has_smaller(self, text: str, key: int | None) -> bool:
        if key is None:
            return False
        digest = blake2b(text.encode(), digest_size=16).digest()
        least = self.least.setdefault(digest, key)
        if key < least:
            self.least[digest] = key
        return least < key


def with_prefix(rows: DataFrame, most: int = TASK_BYTES) -> DataFrame:
    """Add ``prefix``: the shortest of the ``text`` that texts of at most ``most`` bytes begin with.

    Only copies and texts that differ nowhere else share a longer prefix. ``rows`` is
    read twice; pass a written table.
    """
    start = lambda chars: F.xxhash64(F.substring("text", F.lit(1), chars))
    longer = F.floor(F.log(float(STEP), F.greatest(F.length("text"), F.lit(PREFIX_CHARS)) / PREFIX_CHARS)).cast("int")
    levels = F.transform(F.sequence(F.lit(0), longer), lambda i: start((F.lit(PREFIX_CHARS) * F.pow(F.lit(STEP), i)).cast("int")))
    shared = rows.select(F.octet_length("text").alias("size"), F.posexplode(levels).alias("level", "start"))
    # No more prefixes than bytes of text / most are left on a level.
    heavy = stored(shared.groupBy("level", "start").agg(F.sum("size").alias("size")).filter(F.col("size") > most), "prefixes")
    depth = heavy.agg(F.max("level")).first()[0]
    chars = F.lit(PREFIX_CHARS)
    for level in range(0 if depth is None else depth + 1):
        here = heavy.filter(F.col("level") == level).select(F.col("start").alias(f"_start{level}"))
        rows = rows.join(here, start(F.lit(PREFIX_CHARS * STEP**level)) == F.col(f"_start{level}"), "left")
        chars = F.when(F.col(f"_start{level}").isNotNull(), PREFIX_CHARS * STEP ** (level + 1)).otherwise(chars)
    kept = [c for c in rows.columns if not c.startswith("_start")]
    return rows.select(*kept, F.substring("text", F.lit(1), chars).alias("prefix"))


def marked_copies(rows: DataFrame, key: str, most: int = TASK_BYTES) -> DataFrame:
    """The rows without their ``text``, with ``copy``: whether a row with a smaller ``key`` has an equal text.

    Rows with a NULL key are no copies, and nothing is a copy of them. ``text`` must
    not be NULL. ``rows`` is read more than once; pass a written table.
    """
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(1, -(-size // most), rows.sparkSession.sparkContext.defaultParallelism)
    kept = [f for f in rows.schema.fields if f.name != "text"]

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, seen = TextTrie(), []
        for batch in batches:
            keys = batch[key].to_pylist()
            ends = [trie.insert(text.as_py(), k) for text, k in zip(batch["text"], keys, strict=True)]
            seen.append((batch.select([f.name for f in kept]), keys, ends))
        for batch, keys, ends in seen:
            copies = [k is not None and end.least < k for k, end in zip(keys, ends, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(copies, pa.bool_())], [*batch.schema.names, "copy"])

    dealt = with_prefix(rows, most).repartitionByRange(tasks, "prefix").drop("prefix")
    return dealt.mapInArrow(marked, T.StructType([*kept, T.StructField("copy", T.BooleanType())]))
