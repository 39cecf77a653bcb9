"""Quality rules from public tokenizers: texts that their vocabularies fit badly are rejected.

A vocabulary that knows a language needs few tokens for it, hardly ever falls
back to single bytes, and uses many different tokens. Menus, shouting, symbol
noise and random letters show in one of these figures, whatever the language.
How large they normally are depends on the language and on a text's length, so
the band of accepted values comes from the corpus: the middle half of the texts
of one language and length class, widened by ``WIDTH`` times its own size. Texts
without a language are judged with the others of their script.

Words are runs of characters other than ASCII white space. Before the bands, a
text fails with fewer than ``LEAST_WORDS`` words or when more than half of its
words lie in repeated three-word runs; such texts don't shape the bands.

NULL texts count as empty and fail. Repeated rows are judged each. An empty
table gives an empty table; columns other than doc_id, text and lang are left
out. A text is measured whole, in memory of about 20 times its size.
"""

from __future__ import annotations

import os
import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floorpace.llm.vocabularies import load
from floorpace.llm.words import SPACES, Words, count_characters, slices
from floorpace.shared import stored

#: The vocabularies that measure every text, by the name of their columns.
VOCABULARIES = {"multi": "byte_bpe_multi_50k.tiktoken", "piece": "piece_bpe_32k.model"}
#: Figures of each vocabulary, with the least distance from the middle half of the texts that counts as bad.
FIGURES = {"chars_per_token": 0.15, "fallback_share": 0.05, "entropy": 0.6}
WIDTH = 3.0
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    seen: set[str] = set()
    repeated = 0
    for line in text.split("\n"):
        if line in seen:
            repeated += 1
        elif line.strip(SPACES.decode()):
            seen.add(line)
    return repeated


def script_of(text: str) -> str:
    """The script of most letters, as their Unicode names begin; ``none`` without letters."""
    scripts: Counter[str] = Counter()
    for letter, n in Counter(text).items():
        if letter.isalpha():
            scripts[unicodedata.name(letter, "none").split()[0]] += n
    return max(scripts, key=lambda s: (scripts[s], s), default="none")


def measures(docs: DataFrame, folder: str, vocabularies: dict[str, str] = VOCABULARIES) -> DataFrame:
    """The counts and the vocabularies' figures of each text; ``folder`` holds the vocabulary files on every machine."""
    figures = [f"{name}_{figure}" for name in vocabularies for figure in FIGURES]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = load(folder, tuple(vocabularies.values()))
        for batch in slices(batches, "text"):
            texts = batch["text"]
            words = Words(texts)
            chars = np.asarray(pc.utf8_length(texts), dtype=np.int64) - count_characters(texts, SPACES)
            lines = [repeated_lines(t.as_py()) if many else 0 for t, many in zip(texts, count_characters(texts, b"\n"), strict=True)]
            groups = [lang.as_py() or script_of(t.as_py()) for lang, t in zip(batch["lang"], texts, strict=True)]
            counts = [words.count(), chars, count_characters(texts, SYMBOLS), lines, words.count_repeated()]
            shares = []
            for vocabulary in known:
                tokens, broken, entropy = vocabulary.measure(words)
                some = np.maximum(tokens, 1)
                shares += [chars / some, broken / some, entropy]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(groups, pa.string()), *[pa.array(c, pa.int64()) for c in counts],
                 *[pa.array(s, pa.float64()) for s in shares]], ["doc_id", "language", *COUNTS, *figures])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("lang").cast("string").alias("lang"))
    schema = [rows.schema["doc_id"], T.StructField("language", T.StringType()), *[T.StructField(c, T.LongType()) for c in COUNTS],
              *[T.StructField(f, T.DoubleType()) for f in figures]]
    return rows.mapInArrow(measured, T.StructType(schema))


def judged(measured: DataFrame) -> DataFrame:
    """The rows of :func:`measures` with ``base_failed`` and ``kept``; ``measured`` is read twice, so pass a written table."""
    figures = [c for c in measured.columns if c.endswith(tuple(FIGURES))]
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED_PERCENT)
    rows = measured.withColumns({"base_failed": failed, "length_class": F.floor(F.log2(F.greatest("n_words", F.lit(1))))})
    half = [F.percentile_approx(f, F.array(F.lit(0.25), F.lit(0.75)), F.lit(1000)).alias(f"{f}_half") for f in figures]
    # A written table's size is known, so it is broadcast only where it is small.
    bands = stored(rows.filter(~F.col("base_failed")).groupBy("language", "length_class").agg(*half), "bands")
    good = ~F.col("base_failed")
    for f in figures:
        low, high = F.get(f"{f}_half", F.lit(0)), F.get(f"{f}_half", F.lit(1))
        least = next(width for figure, width in FIGURES.items() if f.endswith(figure))
        width = F.greatest((high - low) * WIDTH, F.lit(least))
        good &= F.coalesce(F.col(f).between(low - width, high + width), F.lit(True))
    return rows.join(bands, ["language", "length_class"], "left").withColumn("kept", good).select(
        *measured.columns, "base_failed", "kept")


def rated_documents(spark: SparkSession, folder: str, vocabulary_folder: str | None = None) -> DataFrame:
    """Every document's counts, figures and verdict; the vocabularies' folder defaults to ``TOKENIZER_DIR``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rated = judged(stored(measures(docs, vocabulary_folder or os.environ["TOKENIZER_DIR"]), "fertility"))
    first = ["doc_id", *COUNTS, "base_failed", "kept"]
    return rated.select(*first, *[c for c in rated.columns if c not in first])
