"""Removal of repeated passages.

Every three consecutive lines of a text are one window. So is, from each
sentence on, the shortest run of sentences that has over 50 words. Sentences end
at their marks, wherever lines are broken, so a copy with other line breaks has the
same windows; they end at line breaks as well, for lines without such marks. In
longer stretches without any mark, sentences end at words chosen by their own hash,
the same ones in every copy.

A window that occurs again anywhere in the corpus is a repeat; what its later
occurrences cover, merged, is removed, so the first occurrence stays whole. The
order of occurrences is that of doc_id, NULL first, then of places in the text.
Rows that share a doc_id leave each other's passages alone.

Words are compared, not the white space between them; windows of blank lines alone
don't count. NULL texts stay NULL. A document that repeats a passage wholly may
become empty; it is kept. Equal rows get equal results. A text is handled whole, in
memory of about 50 times its size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floorpace.llm.words import Words, slices
from floorpace.shared import stored

WINDOW_LINES = 3
#: A run of sentences with more words than this is a passage of its own.
PASSAGE_WORDS = 50
#: Without marks, one of so many words in a row is chosen as the end of a sentence.
CHOICE_WORDS = 16
#: Windows in more documents than this, or than one in so many rows, are looked up without a shuffle of their rows.
SHARED_BY, SHARED_SHARE = 10_000, 100_000

RESULT = ["doc_id", "text", "lines", "removed_lines", "removed"]
_WORD = re.compile(r"[^ \t\v\f\r]+")
_FIRST = -2**63
#: An odd number and its inverse modulo 2**64, for hashes of word runs that don't depend on where the run stands.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def mixed(x: np.ndarray, kind: int) -> np.ndarray:
    """Spread a hash over all its bits; ``kind`` keeps hashes of different things apart."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(_BASE) + np.uint64(kind)
    return x ^ (x >> np.uint64(29))


def chosen_words(hashes: np.ndarray, run: np.ndarray) -> np.ndarray:
    """Words whose pair with the next word has the least hash among ``CHOICE_WORDS`` in a row of one ``run``."""
    chosen = np.zeros(len(hashes), dtype=bool)
    if len(hashes) > CHOICE_WORDS:
        pairs = mixed(hashes[:-1] * np.uint64(3) + hashes[1:], 1)
        least = np.lib.stride_tricks.sliding_window_view(pairs, CHOICE_WORDS).argmin(axis=1) + np.arange(len(pairs) - CHOICE_WORDS + 1)
        chosen[least[run[:-CHOICE_WORDS] == run[CHOICE_WORDS:]]] = True
    return chosen


@dataclass
class Windows:
    """The windows of some texts: the text's row, first word, word after the last, first line, line after the last, and hash."""

    row: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    line: np.ndarray
    last: np.ndarray
    window: np.ndarray


class Layout:
    """The lines and words of some texts."""

    def __init__(self, texts: pa.Array):
        lists = pc.split_pattern(texts, "\n")
        self.lines = pc.list_flatten(lists)
        self.row = np.asarray(pc.list_parent_indices(lists), dtype=np.int64)
        self.words = Words(self.lines)
        self.line_of = self.words.row
        self.row_of = self.row[self.line_of]
        #: The first word of each line, and the number of all words.
        self.at = np.searchsorted(self.line_of, np.arange(len(self.lines) + 1))

    def windows(self, width: int) -> Windows:
        n = len(self.line_of)
        distinct = self.words.distinct
        hashes = pd.util.hash_array(distinct.to_numpy(zero_copy_only=False), categorize=False)[self.words.word]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers(_BASE, n), dtype=np.uint64)])
        back = powers(_INVERSE, n + 1)
        run = lambda begin, end: (sums[end] - sums[begin]) * back[begin] + (end - begin).astype(np.uint64)

        first = np.arange(max(0, len(self.lines) - width + 1))
        first = first[self.row[first] == self.row[first + width - 1]]
        first = first[self.at[first + width] > self.at[first]]
        each = mixed(run(self.at[:-1], self.at[1:]), 2)
        text = np.zeros(len(first), dtype=np.uint64)
        for i in range(width):
            text = mixed(text + each[first + i], 3)
        found = [(self.row[first], self.at[first], self.at[first + width], first, first + width, text)]

        marks = np.asarray(pc.match_substring_regex(distinct, r"[.!?]$"), dtype=bool)[self.words.word]
        last_of_text = np.append(self.row_of[1:] != self.row_of[:-1], True)[:n]
        last_of_line = np.append(self.line_of[1:] != self.line_of[:-1], True)[:n]
        sentences = marks | last_of_text
        ends = np.flatnonzero(sentences) + 1
        sizes = np.diff(np.concatenate([[0], ends]))
        unmarked = np.flatnonzero(np.repeat(sizes > PASSAGE_WORDS, sizes))
        # Chosen within the stretch alone, so that the texts around a copy don't matter.
        sentences[unmarked] |= chosen_words(hashes[unmarked], np.repeat(np.arange(len(sizes)), sizes)[unmarked])
        for stops in (sentences, marks | last_of_line):
            ends = np.flatnonzero(stops) + 1
            begin = np.concatenate([[0], ends[:-1]]).astype(np.int64)[:len(ends)]
            to = np.searchsorted(ends, begin + PASSAGE_WORDS + 1)
            begin, to = begin[to < len(ends)], to[to < len(ends)]
            end = ends[to]
            inside = self.row_of[begin] == self.row_of[end - 1] if n else np.zeros(0, dtype=bool)
            begin, end = begin[inside], end[inside]
            # Blank lines between the words of a passage go with it, those around it stay.
            found.append((self.row_of[begin], begin, end, self.line_of[begin] + 1, self.line_of[end - 1], mixed(run(begin, end), 4)))
        parts = [np.concatenate(column) for column in zip(*found, strict=True)]
        _, once = np.unique(mixed(parts[5] + parts[1].astype(np.uint64), 5), return_index=True)
        return Windows(*[p[once] for p in parts[:5]], parts[5][once].view(np.int64))


def key_of(row: np.ndarray, window: np.ndarray) -> np.ndarray:
    return mixed(window.view(np.uint64) + row.astype(np.uint64) * np.uint64(_INVERSE), 6)


def spread(begin: np.ndarray, end: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie in one of some ranges."""
    there = begin < end
    change = np.bincount(begin[there], minlength=n + 1) - np.bincount(end[there], minlength=n + 1)
    return np.cumsum(change)[:n] > 0


def shortened(line: str, gone: np.ndarray) -> str:
    """A line without some of its words and the blanks after them."""
    starts = [m.start() for m in _WORD.finditer(line)]
    stops = [*starts[1:], len(line)]
    head = "" if gone[0] else line[:starts[0]]
    return head + "".join(line[a:b] for a, b, g in zip(starts, stops, gone, strict=True) if not g).rstrip()


def without_repeats(texts: pa.Array, known: pa.Array, width: int) -> tuple[list[str], np.ndarray, list[list[int]]]:
    """The texts without their windows in ``known`` (a list for each) and without repeats inside them.

    Gives also the number of lines of each text before, and which lines went as a whole.
    """
    layout = Layout(texts)
    w = layout.windows(width)
    key = key_of(w.row, w.window)
    gone = np.isin(key, key_of(np.asarray(pc.list_parent_indices(known), dtype=np.int64), np.asarray(pc.list_flatten(known), dtype=np.int64)))
    # The first occurrence inside a text stays, unless it is a repeat itself.
    order = np.lexsort((w.begin, w.line, key))
    _, start, same = np.unique(key[order], return_index=True, return_inverse=True)
    first = np.empty(len(key), dtype=np.int64)
    first[order] = order[start][same]
    again = ~gone & (first != np.arange(len(key)))
    begin, line = np.where(again, np.maximum(w.begin, w.end[first]), w.begin), np.where(again, np.maximum(w.line, w.last[first]), w.line)
    of = gone | again
    words = spread(begin[of], w.end[of], len(layout.line_of))
    blank = spread(line[of], w.last[of], len(layout.lines))
    size = np.diff(layout.at)
    left = size - np.bincount(layout.line_of[words], minlength=len(size))
    removed = np.where(size > 0, left == 0, blank)
    lines = np.bincount(layout.row, minlength=len(texts))
    ends = np.cumsum(lines)
    out, numbers = texts.to_pylist(), [[] for _ in range(len(texts))]
    for row in np.unique(layout.row[removed | (left < size)]):
        kept = []
        for i in range(ends[row] - lines[row], ends[row]):
            if removed[i]:
                numbers[row].append(int(i - ends[row] + lines[row]))
            else:
                line = layout.lines[i].as_py()
                kept.append(line if left[i] == size[i] else shortened(line, words[layout.at[i]:layout.at[i + 1]]))
        out[row] = "\n".join(kept)
    return out, lines, numbers


def dedup_lines(docs: DataFrame, width: int = WINDOW_LINES) -> DataFrame:
    """Documents with repeated passages removed.

    Returns a row for each row of ``docs``: doc_id, the remaining text, lines
    (before), removed_lines and removed (0-based numbers of the lines that went as
    a whole, ascending). Other lines may have lost sentences.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            w = Layout(batch["text"]).windows(width)
            _, once, times = np.unique(key_of(w.row, w.window), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([batch["place"].take(pa.array(w.row[once])), pa.array(w.window[once]), pa.array(times > 1)],
                                             ["place", "window", "again"])

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Only texts that have something to lose are taken apart; the others leave as they are."""
        for batch in batches:
            kept = batch.filter(batch["gone"].is_null())
            lines = pc.add(pc.count_substring(kept["text"], "\n"), 1).fill_null(0).cast(pa.int32())
            none = pa.array([0] * len(kept), pa.int32())
            yield pa.RecordBatch.from_arrays([kept["doc_id"], kept["text"], lines, none, pa.array([[]] * len(kept), pa.list_(pa.int32()))], RESULT)
            yield from shortened_texts(slices([batch.filter(batch["gone"].is_valid())], "text"))

    def shortened_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            there = batch["text"].is_valid()
            texts, lines, removed = without_repeats(batch["text"].fill_null(""), batch["gone"].fill_null([]), width)
            texts = [t if known else None for t, known in zip(texts, there.to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(texts, pa.string()), pa.array(np.where(there, lines, 0), pa.int32()),
                 pa.array([len(r) for r in removed], pa.int32()), pa.array(removed, pa.list_(pa.int32()))], RESULT)

    rows = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(_FIRST)).alias("place"))
    windows = stored(rows.filter("text IS NOT NULL").select("place", "text").mapInArrow(found, "place long, window long, again boolean"), "windows")
    # Numbers alone are aggregated, before the shuffle too, so a passage that most documents share is a row for each task.
    repeated = stored(windows.groupBy("window").agg(F.min("place").alias("first"), F.max("place").alias("last"), F.count("*").alias("n"))
                      .filter("first < last").select("window", "first", "n"), "repeated")
    most = max(SHARED_BY, windows.count() // SHARED_SHARE)
    # No more than SHARED_SHARE windows have that many rows.
    common = F.broadcast(repeated.filter(F.col("n") > most).select("window", "first"))
    rare = repeated.filter(F.col("n") <= most).select("window", "first")
    later = (windows.join(common, "window").unionByName(windows.join(common, "window", "left_anti").join(rare, "window"))
             .filter(F.col("place") > F.col("first")))
    # A text that repeats itself is looked at even if it repeats no other.
    later = later.select("place", "window").unionByName(windows.filter("again").select("place", F.lit(None).cast("long").alias("window")))
    gone = later.groupBy(F.col("place").alias("of")).agg(F.collect_set("window").alias("gone"))
    schema = T.StructType([rows.schema["doc_id"], T.StructField("text", T.StringType()), *[T.StructField(c, T.IntegerType()) for c in
                           ("lines", "removed_lines")], T.StructField("removed", T.ArrayType(T.IntegerType()))])
    return rows.join(gone, F.col("place") == F.col("of"), "left").select("doc_id", "text", "gone").mapInArrow(rest, schema)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder without passages that stand earlier in the corpus."""
    return dedup_lines(spark.read.parquet(f"{folder}/documents.parquet"))
