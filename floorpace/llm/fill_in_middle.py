"""Fill-in-the-middle examples, cut from texts that are kept as seekable compressed frames.

A text is stored as separate Zstandard frames, each with the number of characters
up to its end. A part of it is read by decompressing only the frames that hold it.
An example moves the middle part of a text to its end, behind marks: whole frames
go into it as they are, and only those at a cut are decompressed and written anew.
Whatever reads a text or an example piece by piece needs the memory of one frame.

Rows: a NULL text is an empty one; repeated rows and ids give a row each; a NULL
doc_id is cut as if it were an empty string; an empty table gives an empty table.
Other columns are left out. Texts of any length are cut over their whole length.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floorpace.shared import stored

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Characters of a frame.
FRAME_CHARS = 16_384
LEVEL = 3
#: Of a hundred texts, those that are cut, and of a hundred that are cut, those that begin with the suffix.
CUT_SHARE, SUFFIX_FIRST_SHARE = 90, 20

FRAMES = [T.StructField("ends", T.ArrayType(T.LongType())), T.StructField("frames", T.ArrayType(T.BinaryType()))]


class FrameWriter:
    """Builds the frames of a text from its pieces."""

    def __init__(self, frame_chars: int = FRAME_CHARS):
        self.frame_chars = frame_chars
        self.compress = zstandard.ZstdCompressor(level=LEVEL).compress
        self.start()

    def start(self) -> None:
        self.ends: list[int] = []
        self.frames: list[bytes] = []
        self.open: list[str] = []
        self.waiting = 0

    def add_frame(self, chars: int, frame: bytes) -> None:
        """Add a frame that is compressed already."""
        self.ends.append((self.ends[-1] if self.ends else 0) + chars)
        self.frames.append(frame)

    def close_frame(self) -> None:
        if self.waiting:
            self.add_frame(self.waiting, self.compress("".join(self.open).encode()))
            self.open, self.waiting = [], 0

    def add(self, piece: str) -> None:
        at = 0
        while at < len(piece):
            part = piece[at:at + self.frame_chars - self.waiting]
            self.open.append(part)
            self.waiting += len(part)
            at += len(part)
            if self.waiting == self.frame_chars:
                self.close_frame()

    def add_part(self, text: FramedText, start: int, stop: int) -> None:
        """Add the characters from ``start`` to ``stop`` of another text; its large whole frames are copied."""
        for i, first, last in text.frames_between(start, stop):
            whole = last - first == text.length_of(i)
            if whole and last - first >= self.frame_chars:
                self.close_frame()
                self.add_frame(last - first, text.frames[i])
            else:
                self.add(text.frame(i)[first:last])

    def finish(self) -> FramedText:
        self.close_frame()
        done = FramedText(self.ends, self.frames)
        self.start()
        return done


class FramedText:
    """A text in separately compressed frames; ``ends`` has the number of characters up to the end of each."""

    def __init__(self, ends: list[int], frames: list[bytes]):
        self.ends, self.frames = ends, frames
        self._last: tuple[int, str] = (-1, "")

    def __len__(self) -> int:
        return self.ends[-1] if self.ends else 0

    def length_of(self, i: int) -> int:
        return self.ends[i] - (self.ends[i - 1] if i else 0)

    def frame(self, i: int) -> str:
        """One frame's text; that read last is kept."""
        if self._last[0] != i:
            self._last = (i, zstandard.ZstdDecompressor().decompress(self.frames[i]).decode())
        return self._last[1]

    def frames_between(self, start: int, stop: int) -> Iterator[tuple[int, int, int]]:
        """The frames that hold characters from ``start`` to ``stop``, each with its own first and last place among them."""
        i = bisect_right(self.ends, start)
        while start < stop and i < len(self.ends):
            before = self.ends[i] - self.length_of(i)
            last = min(stop, self.ends[i])
            yield i, start - before, last - before
            start, i = last, i + 1

    def read(self, start: int = 0, stop: int | None = None) -> Iterator[str]:
        """The characters from ``start`` to ``stop``, frame by frame."""
        for i, first, last in self.frames_between(start, len(self) if stop is None else stop):
            yield self.frame(i)[first:last]

    def find(self, mark: str, start: int) -> int:
        """Where a mark stands first at or after ``start``, also across frames."""
        kept = ""
        for piece in self.read(start):
            at = (kept + piece).find(mark)
            if at >= 0:
                return start - len(kept) + at
            start += len(piece)
            kept = (kept + piece)[-(len(mark) - 1):]
        raise ValueError(f"the example has no {mark}")


def digest(pieces: Iterator[str]) -> str:
    sha = hashlib.sha256()
    for piece in pieces:
        sha.update(piece.encode())
    return sha.hexdigest()


def infill(text: FramedText, form: str, first: int, second: int, writer: FrameWriter) -> FramedText:
    """The example of a text that is cut after ``first`` and ``second`` characters."""
    if form == "plain":
        return text
    prefix, suffix = (PREFIX, 0, first), (SUFFIX, second, len(text))
    for mark, start, stop in [*([suffix, prefix] if form == "spm" else [prefix, suffix]), (MIDDLE, first, second)]:
        writer.add(mark)
        writer.add_part(text, start, stop)
    return writer.finish()


def restore(example: FramedText, form: str) -> Iterator[str]:
    """The text that an example was cut from, piece by piece; only the example and its form are read."""
    if form == "plain":
        yield from example.read()
        return
    second = example.find(PREFIX if form == "spm" else SUFFIX, len(PREFIX))
    third = example.find(MIDDLE, second + len(SUFFIX))
    one, two = (len(PREFIX), second), (second + len(SUFFIX), third)
    prefix, suffix = (two, one) if form == "spm" else (one, two)
    yield from example.read(*prefix)
    yield from example.read(third + len(MIDDLE))
    yield from example.read(*suffix)


def with_cuts(docs: DataFrame, cut_share: int = CUT_SHARE, suffix_first_share: int = SUFFIX_FIRST_SHARE) -> DataFrame:
    """doc_id, text, its length ``n``, the example's ``form`` and the two cuts, all drawn from a hash of the doc_id.

    The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or
    ``plain``: such a text stays as it is. Empty texts and those that hold a mark
    are plain too, so every example can be turned back.
    """
    text = F.coalesce("text", F.lit(""))
    seed = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring("seed", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    first, second = [F.pmod(h, F.col("n") + 1) for h in draw[:2]]
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    plain = (F.col("n") == 0) | marked | (F.pmod(draw[2], F.lit(100)) >= cut_share)
    form = F.when(plain, "plain").when(F.pmod(draw[3], F.lit(100)) < suffix_first_share, "spm").otherwise("psm")
    return (docs.select("doc_id", text.alias("text"), seed.alias("seed")).withColumn("n", F.length("text").cast("long"))
            .select("doc_id", "text", "n", form.alias("form"), F.least(first, second).alias("first"),
                    F.greatest(first, second).alias("second")))


def as_frames(docs: DataFrame) -> DataFrame:
    """The rows with their ``text`` as frames (``ends``, ``frames``) in its place."""
    def framed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = FrameWriter()
        for batch in batches:
            texts = []
            for text in batch["text"]:
                writer.add(text.as_py())
                texts.append(writer.finish())
            yield with_frames(batch.drop_columns(["text"]), texts)

    return docs.mapInArrow(framed, T.StructType([f for f in docs.schema.fields if f.name != "text"] + FRAMES))


def with_frames(batch: pa.RecordBatch, texts: list[FramedText]) -> pa.RecordBatch:
    columns = [pa.array([t.ends for t in texts], pa.list_(pa.int64())), pa.array([t.frames for t in texts], pa.list_(pa.binary()))]
    return pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "ends", "frames"])


def framed_texts(batch: pa.RecordBatch) -> Iterator[FramedText]:
    for ends, frames in zip(batch["ends"], batch["frames"], strict=True):
        yield FramedText(ends.as_py(), frames.as_py())


def infilled(texts: DataFrame) -> DataFrame:
    """The examples of framed texts with ``form``, ``first`` and ``second``, framed in turn."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = FrameWriter()
        for batch in batches:
            plan = zip(framed_texts(batch), *[batch[c].to_pylist() for c in ("form", "first", "second")], strict=True)
            yield with_frames(batch.drop_columns(["ends", "frames"]), [infill(*row, writer) for row in plan])

    return texts.mapInArrow(cut, T.StructType([f for f in texts.schema.fields if f.name not in ("ends", "frames")] + FRAMES))


def read_back(examples: DataFrame) -> DataFrame:
    """Each example's text (``output``) and the text that it was cut from (``restored``), both whole."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(zip(framed_texts(batch), batch["form"].to_pylist(), strict=True))
            yield replaced(batch, output=["".join(t.read()) for t, _ in rows], restored=["".join(restore(t, f)) for t, f in rows])

    return examples.mapInArrow(read, text_schema(examples, "output", "restored"))


def digests(examples: DataFrame) -> DataFrame:
    """The SHA-256 of each example's text and of the text that it was cut from, read frame by frame."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(zip(framed_texts(batch), batch["form"].to_pylist(), strict=True))
            yield replaced(batch, output_sha256=[digest(t.read()) for t, _ in rows],
                           restored_sha256=[digest(restore(t, f)) for t, f in rows])

    return examples.mapInArrow(read, text_schema(examples, "output_sha256", "restored_sha256"))


def replaced(batch: pa.RecordBatch, **columns: list[str]) -> pa.RecordBatch:
    """The batch with text columns in the place of its frames."""
    kept = batch.drop_columns(["ends", "frames"])
    return pa.RecordBatch.from_arrays([*kept.columns, *[pa.array(c, pa.string()) for c in columns.values()]],
                                      [*kept.schema.names, *columns])


def text_schema(examples: DataFrame, *names: str) -> T.StructType:
    kept = [f for f in examples.schema.fields if f.name not in ("ends", "frames")]
    return T.StructType(kept + [T.StructField(n, T.StringType()) for n in names])


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's cut, with digests of its example and of the text turned back from it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    part = lambda length: F.when(F.col("form") != "plain", length).cast("long")
    return digests(infilled(stored(as_frames(with_cuts(docs)), "frames"))).select(
        "doc_id", "n", "form", part(F.col("first")).alias("prefix_chars"),
        part(F.col("second") - F.col("first")).alias("middle_chars"), "output_sha256", "restored_sha256")
