"""Language identification by words, backing off to character n-grams.

A known word adds its log frequency in each language. A word that isn't known
is judged by its longest character n-grams that are: first those of five
characters, then shorter ones. The language with the largest mean wins.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorpace.llm.sampling import hash_limit

#: Labelled documents of each language that are learned from, at most (drawn by a hash of their text).
LANGUAGE_ROWS = 5000
#: Words and n-grams that the model keeps, the most frequent first, and how often one has to occur.
WORDS, GRAMS, LEAST_COUNT = 100_000, 50_000, 3
GRAM_SIZES = (5, 4, 3, 2, 1)
UNKNOWN = "und"

_WORD = re.compile(r"[^\W\d_]+")


def grams(word: str, size: int) -> list[str]:
    """The character n-grams of a word with its ends marked."""
    w = f" {word} "
    return [w[i:i + size] for i in range(len(w) - size + 1)]


class Model:
    """Log frequencies of words and n-grams in each language."""

    def __init__(self, languages: list[str], words: dict[str, list[int]], by_size: dict[int, dict[str, list[int]]]):
        self.languages = languages
        self.words = self._logs(words)
        self.grams = {n: self._logs(g) for n, g in by_size.items()}

    def _logs(self, counts: dict[str, list[int]]) -> dict[str, np.ndarray]:
        if not counts:
            return {}
        table = np.array(list(counts.values()), dtype=float) + 0.1
        return dict(zip(counts, np.log(table / table.sum(axis=0)).astype("float32"), strict=True))

    def of_unseen(self, word: str) -> np.ndarray:
        """The mean log frequency of the word's longest known n-grams."""
        for n in GRAM_SIZES:
            known = self.grams.get(n, {})
            if found := [known[g] for g in grams(word, n) if g in known]:
                return np.mean(found, axis=0)
        return np.zeros(len(self.languages), dtype="float32")

    def predict(self, text: str | None, unseen: dict[str, np.ndarray]) -> tuple[str, float]:
        """The language and its share of the score; ``unseen`` keeps results for words that come again."""
        found = _WORD.findall((text or "").lower())
        # Fractions and other number signs match too, but are no letters.
        if not self.languages or not any(c.isalpha() for word in found for c in word):
            return UNKNOWN, 0.0
        rows, times = [], []
        for word, n in Counter(found).items():
            logs = self.words.get(word)
            if logs is None and (logs := unseen.get(word)) is None:
                if len(unseen) > 200_000:
                    unseen.clear()
                logs = unseen[word] = self.of_unseen(word)
            rows.append(logs)
            times.append(n)
        mean = np.array(times, dtype="float32") @ np.array(rows) / len(found)
        best = int(mean.argmax())
        return self.languages[best], float(1 / np.exp((mean - mean[best]).astype(float)).sum())


def train(labelled: DataFrame) -> Model:
    """Learn from ``labelled`` (text and lang, neither NULL); an empty table gives a model without languages."""
    rows = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(rows)
    place = {x: i for i, x in enumerate(languages)}
    if not rows:
        return Model([], {}, {})
    limits = F.create_map(*[F.lit(x) for lang, n in rows.items() for x in (lang, hash_limit(min(1.0, LANGUAGE_ROWS / n)))])
    chosen = labelled.filter(F.xxhash64("text") <= limits[F.col("lang")])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words: dict[str, Counter] = {}
        for pdf in batches:
            for text, lang in zip(pdf["text"], pdf["lang"], strict=True):
                words.setdefault(lang, Counter()).update(_WORD.findall(text.lower()))
        rows = []
        for lang, counter in words.items():
            rows += [(0, w, place[lang], n) for w, n in counter.items()]
            for size in GRAM_SIZES:
                parts: Counter = Counter()
                for w, n in counter.items():
                    for g in grams(w, size):
                        parts[g] += n
                rows += [(size, g, place[lang], n) for g, n in parts.items()]
        yield pd.DataFrame(rows, columns=["size", "term", "lang", "n"])

    sums = [F.sum(F.when(F.col("lang") == i, F.col("n")).otherwise(0)).alias(f"n{i}") for i in range(len(languages))]
    counts = (chosen.select("text", "lang").mapInPandas(count, "size int, term string, lang int, n long")
              .groupBy("size", "term").agg(F.sum("n").alias("total"), *sums).filter(F.col("total") >= LEAST_COUNT))
    tables: dict[int, dict[str, list[int]]] = {}
    top = [counts.filter(F.col("size") == 0).orderBy(F.desc("total"), "term").limit(WORDS),
           counts.filter(F.col("size") > 0).orderBy(F.desc("total"), "term").limit(GRAMS)]
    for r in top[0].unionByName(top[1]).collect():
        tables.setdefault(r["size"], {})[r.term] = list(r[3:])
    return Model(languages, tables.pop(0, {}), tables)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that the model never learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def identify(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, lang_pred and score (0 to 1) of every row of ``docs``.

    Learns from the documents with a lang that aren't held out. A text that is
    NULL or has no letter gets ``und`` and 0, as does every text where nothing
    could be learned.
    """
    known = docs.select("doc_id", "text", "lang").filter("text is not null and lang is not null")
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(train(known.filter(~held_out(F.col("doc_id"))).select("text", "lang")))

    @F.pandas_udf("struct<lang_pred: string, score: double>")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        unseen: dict[str, np.ndarray] = {}
        for texts in batches:
            yield pd.DataFrame([model.value.predict(t, unseen) for t in texts], columns=["lang_pred", "score"])

    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predicted("text").alias("p")).select("doc_id", "held_out", "p.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document of a folder."""
    return identify(spark.read.parquet(f"{folder}/documents.parquet"))
