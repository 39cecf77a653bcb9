"""Words and characters of many texts at once, counted on the columns of an Arrow batch.

A word is a run of characters other than the blank and the five ASCII control
characters of white space; other Unicode spaces belong to words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\v\f\r"
#: Text bytes that are counted at once; a longer text is taken alone. The arrays need about 20 times as much memory.
SLICE_BYTES = 4_000_000


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts have about ``most`` bytes together, or one longer text."""
    for batch in batches:
        size = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0), dtype=np.int64)
        part = np.cumsum(size) // most
        at = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [len(part)]]) if len(part) else [0]
        for start, stop in zip(at, at[1:]):
            yield batch.slice(start, stop - start)


def count_characters(texts: pa.Array, characters: bytes) -> np.ndarray:
    """How often any of some ASCII characters stands in each text; ``texts`` has no NULLs."""
    wanted = np.zeros(256, dtype=bool)
    wanted[list(characters)] = True
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if not len(texts) or ends[0] == ends[-1]:
        return np.zeros(len(texts), dtype=np.int64)
    hits = np.cumsum(wanted[np.frombuffer(data, dtype=np.uint8)[ends[0]:ends[-1]]], dtype=np.int64)
    return np.diff(np.concatenate([[0], hits])[ends - ends[0]])


class Words:
    """The words of a batch's texts: for each word the row of its text and its number among the ``distinct`` ones."""

    def __init__(self, texts: pa.Array):
        lists = pc.ascii_split_whitespace(texts)
        row, found = pc.list_parent_indices(lists), pc.list_flatten(lists)
        there = pc.greater(pc.binary_length(found), 0)  # white space at either end leaves an empty one
        coded = found.filter(there).dictionary_encode()
        self.rows = len(texts)
        self.row = np.asarray(row.filter(there), dtype=np.int64)
        self.word = np.asarray(coded.indices, dtype=np.int64)
        self.distinct = coded.dictionary

    def per_row(self, rows: np.ndarray) -> np.ndarray:
        return np.bincount(rows, minlength=self.rows)

    def count(self) -> np.ndarray:
        """Words of each text."""
        return self.per_row(self.row)

    def count_distinct(self) -> np.ndarray:
        """Different words of each text."""
        many = max(1, len(self.distinct))
        return self.per_row(pd.unique(self.row * many + self.word) // many)

    def count_repeated(self, length: int = 3) -> np.ndarray:
        """Words of each text that lie in a run of ``length`` words found there twice or more, the first one included."""
        starts = max(0, len(self.row) - length + 1)
        run = self.row[:starts]
        for i in range(length):  # numbers of longer and longer runs, each exact
            run = pd.factorize(run * max(1, len(self.distinct)) + self.word[i:i + starts])[0].astype(np.int64)
        inside = self.row[:starts] == self.row[length - 1:]
        again = np.bincount(run[inside], minlength=starts + 1)[run] > 1
        covered = np.zeros(len(self.row), dtype=bool)
        for i in range(length):
            covered[i:i + starts] |= again & inside
        return self.per_row(self.row[covered])
