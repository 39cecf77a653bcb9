"""Toxicity scores by weak supervision.

Many simple voters each say whether a text looks toxic: lists of whole words,
lists of word beginnings, a fixed list of insults, shouting. A generative model
then estimates, without trusting any voter, how often each of them fires on
toxic and on clean texts, and which voters depend on each other, from how they
vote together over the whole corpus. Its posterior probabilities are the labels
on which a linear classifier is trained, which scores every text.

A few labelled documents choose the words of the lists and anchor the model. A
score depends on the text alone.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorpace.llm.sampling import drawn
from floorpace.llm.shingles import let, shingles
from floorpace.shared import stored

#: Labelled documents that choose the words, and documents that train the classifier, at most (drawn by a hash of their text).
LABELLED_ROWS, TRAINING_ROWS = 20_000, 20_000
#: Words and word beginnings in all lists together, and the G-test statistic that lets one in: at least, and as a share of the best one's.
TERMS, LEAST_EVIDENCE, EVIDENCE_SHARE = 2000, 12.0, 0.05
#: Lists of words and of beginnings; each list is one voter.
LISTS = 5
BEGINNINGS = (3, 4, 5)
INSULTS = ("idiot idiots moron morons stupid dumb scum trash loser losers pathetic worthless disgusting clown filth vermin "
           "bastard bitch asshole fuck fucking shit cunt whore slut retard").split()
VOTERS = 2 * LISTS + 2

_WORD = re.compile(r"[^\W\d_]+")


def terms(text: str | None) -> set[str]:
    """The distinct words of a text, and the beginnings of the longer ones, marked with a star."""
    words = set(_WORD.findall((text or "").lower()))
    return words | {w[:k] + "*" for w in words for k in BEGINNINGS if len(w) > k}


def evidence(toxic: int, clean: int, all_toxic: int, all_clean: int) -> float:
    """G-test statistic of a term's document counts; negative for terms of clean texts."""
    n, total = toxic + clean, all_toxic + all_clean
    cells = ((toxic, n * all_toxic), (clean, n * all_clean), (all_toxic - toxic, (total - n) * all_toxic), (all_clean - clean, (total - n) * all_clean))
    g = 2 * sum(o * math.log(o * total / e) for o, e in cells if o and e)
    return g if toxic * all_clean > clean * all_toxic else -g


def sampled(df: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` rows at most, the same each time, drawn by a hash of their text."""
    share = min(1.0, rows / max(1, df.count()))
    return df.filter(drawn(share, "text", F.lit(7)))


def without_copies(df: DataFrame) -> DataFrame:
    """One text of each group of much alike ones, or a learner takes the words of a copied text for toxic or clean.

    Texts count as alike if one of three minimum shingle hashes agrees; each of
    them also drops a few texts that only share a passage.
    """
    lowest = let(shingles(F.col("text")), lambda s: F.array(*[
        F.array_min(F.transform(s, lambda h, k=k: F.xxhash64(h, F.lit(k)))) for k in range(3)]))
    out = stored(df.select(*df.columns, lowest.alias("__lowest")), "sample")
    for k in range(3):
        out = out.withColumn(f"__m{k}", F.col("__lowest")[k]).dropDuplicates([f"__m{k}"])
    return out.select(*df.columns)


def choose_terms(labelled: DataFrame) -> list[tuple[str, float]]:
    """The terms that tell toxic texts best, with their evidence; ``labelled`` has text and toxic (0 or 1)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = {0: Counter(), 1: Counter()}
        for pdf in batches:
            for text, toxic in zip(pdf["text"], pdf["toxic"], strict=True):
                found[toxic].update(terms(text))
        rows = [(t, n, found[0][t]) for t, n in found[1].items()]
        rows += [(t, 0, n) for t, n in found[0].items() if t not in found[1]]
        yield pd.DataFrame(rows, columns=["term", "toxic", "clean"])

    totals = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    counts = (labelled.mapInPandas(count, "term string, toxic long, clean long")
              .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .filter("toxic > 2 and toxic > clean").orderBy(F.desc(F.col("toxic") - F.col("clean")), "term").limit(20 * TERMS))
    scored = [(r.term, evidence(r.toxic, r.clean, totals.get(1, 0), totals.get(0, 0))) for r in counts.collect()]
    least = max(LEAST_EVIDENCE, EVIDENCE_SHARE * max((g for _, g in scored), default=0.0))
    return sorted((x for x in scored if x[1] >= least), key=lambda x: (-x[1], x[0]))[:TERMS]


def voting_lists(chosen: list[tuple[str, float]]) -> dict[str, int]:
    """The voters of each term, as bits: words and beginnings are dealt to their lists in turn."""
    bits: dict[str, int] = {}
    words = [t for t, _ in chosen if t[-1] != "*"]
    starts = [t for t, _ in chosen if t[-1] == "*"]
    for group, first in ((words, 0), (starts, LISTS)):
        for i, t in enumerate(group):
            bits[t] = 1 << (first + i % LISTS)
    for t in INSULTS:
        bits[t] = bits.get(t, 0) | 1 << 2 * LISTS
    return bits


def votes(text: str | None, lists: dict[str, int]) -> int:
    """The voters that call a text toxic, as bits."""
    out = 0
    for t in terms(text) & lists.keys():
        out |= lists[t]
    letters = [c for c in text or "" if c.isalpha()] if text and text.count("!") > len(text) / 100 else []
    return out | (1 << 2 * LISTS + 1) * (sum(c.isupper() for c in letters) > len(letters) / 2 > 0)


class LabelModel:
    """Latent-class model of the voters with a tree of dependencies, fitted by expectation maximisation.

    ``patterns`` is a 0/1 matrix of votes, a row for each distinct pattern, with
    ``counts`` of documents and the documents among them labelled toxic and clean.
    """

    def __init__(self, patterns: np.ndarray, counts: np.ndarray, toxic: np.ndarray, clean: np.ndarray):
        self.x, self.parent = patterns.astype(int), [-1] * patterns.shape[1]
        fired = self.x.sum(axis=1)
        p = np.where(fired > 1, 0.95, np.where(fired == 1, 0.5, 0.02))
        for _ in range(2):  # first with independent voters, then with the dependencies that these leave
            for _ in range(50):
                weight = toxic + (counts - toxic - clean) * p  # expected toxic documents of each pattern
                self._fit(weight, counts - weight)
                p = self.posterior(self.x)
            self.parent = self._tree(weight, counts - weight)

    def _fit(self, toxic: np.ndarray, clean: np.ndarray) -> None:
        self.prior = np.log([clean.sum() + 1, toxic.sum() + 1])
        # table[j, y, value of the parent, own value]
        self.table = np.zeros((len(self.parent), 2, 2, 2))
        for j, k in enumerate(self.parent):
            above = self.x[:, k] if k >= 0 else np.zeros(len(self.x), dtype=int)
            for y, w in enumerate((clean, toxic)):
                np.add.at(self.table[j, y], (above, self.x[:, j]), w)
        self.table += 0.5
        self.table = np.log(self.table / self.table.sum(axis=3, keepdims=True))

    def _tree(self, toxic: np.ndarray, clean: np.ndarray) -> list[int]:
        """Each voter's parent in the tree of largest mutual information within the classes."""
        n = len(self.parent)
        shared, total = np.zeros((n, n)), toxic.sum() + clean.sum()
        for w in (toxic, clean):
            on = self.x.T @ (self.x * w[:, None]) + 0.25
            ones, all_ = np.diag(on), w.sum() + 1
            for both, a, b in ((on, ones[:, None], ones[None, :]), (ones[:, None] - on, ones[:, None], all_ - ones[None, :]),
                               (ones[None, :] - on, all_ - ones[:, None], ones[None, :]),
                               (all_ - ones[:, None] - ones[None, :] + on, all_ - ones[:, None], all_ - ones[None, :])):
                both = np.maximum(both, 1e-9)
                shared += both / total * np.log(both * all_ / np.maximum(a * b, 1e-9))
        parent, inside = [-1] * n, [0]
        while len(inside) < n:
            a, b = max(((i, j) for i in inside for j in range(n) if j not in inside), key=lambda e: shared[e])
            parent[b] = a if shared[a, b] > 1e-4 else -1
            inside.append(b)
        return parent

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """The probability that texts with these votes are toxic."""
        log = np.tile(self.prior, (len(patterns), 1))
        for j, k in enumerate(self.parent):
            above = patterns[:, k] if k >= 0 else np.zeros(len(patterns), dtype=int)
            log += self.table[j][:, above, patterns[:, j]].T
        return 1 / (1 + np.exp(np.clip(log[:, 0] - log[:, 1], -500, 500)))


def _unpacked(masks: list[int]) -> np.ndarray:
    return np.array(masks, dtype=int)[:, None] >> np.arange(VOTERS) & 1


def train(docs: DataFrame, labelled: DataFrame) -> tuple[dict[str, float], float]:
    """Weights of the terms and the intercept of the classifier.

    ``docs`` has text, all of which vote; ``labelled`` has text and toxic. Without
    toxic labels the fixed voters are left, and without any document the
    classifier calls everything clean.
    """
    labelled = labelled.filter("toxic in (0, 1)").select("text", F.col("toxic").cast("int"))
    labelled = stored(without_copies(sampled(labelled, LABELLED_ROWS)), "labelled")
    chosen = choose_terms(labelled)
    lists = voting_lists(chosen)
    vocabulary = sorted(lists)

    @F.pandas_udf("int")
    def vote(text: pd.Series) -> pd.Series:
        return pd.Series([votes(t, lists) for t in text], dtype="int32")

    # There are 2**VOTERS patterns at most, however many documents.
    tally = {r.v: r["count"] for r in docs.select(vote("text").alias("v")).groupBy("v").count().collect()}
    known: dict[tuple[int, int], int] = {(r.v, r.toxic): r["count"] for r in labelled.select(vote("text").alias("v"), "toxic").groupBy("v", "toxic").count().collect()}
    if not tally:
        return {}, -10.0
    masks = sorted({*tally, *(v for v, _ in known)})
    of = lambda y: np.array([known.get((m, y), 0) for m in masks], dtype=float)
    toxic, clean = of(1), of(0)
    counts = np.maximum([tally.get(m, 0) for m in masks], toxic + clean)
    model = LabelModel(_unpacked(masks), counts, toxic, clean)
    label = dict(zip(masks, model.posterior(_unpacked(masks)).tolist(), strict=True))

    @F.pandas_udf("struct<label: double, terms: array<string>>")
    def example(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"label": [label.get(votes(t, lists), 0.0) for t in text], "terms": [sorted(terms(t) & lists.keys()) for t in text]})

    rows = without_copies(sampled(docs.select("text"), TRAINING_ROWS)).select(example("text").alias("e")).select("e.*")
    # Few distinct sets of terms remain; each counts once as toxic and once as clean, by its label.
    rows = rows.groupBy("terms").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    rows = stored(rows.select("terms", F.explode(F.array(*[F.struct(F.lit(float(y)).alias("label"), F.col(c).alias("weight")) for y, c in ((1, "toxic"), (0, "clean"))])).alias("l"))
                  .select("terms", "l.*").filter("weight > 1e-6"), "examples")
    if rows.select("label").distinct().count() < 2:
        return {}, -10.0
    vectors = CountVectorizerModel.from_vocabulary(vocabulary, "terms", "features").setBinary(True).transform(rows)
    fitted = LogisticRegression(weightCol="weight", regParam=1e-5, standardization=False, maxIter=60).fit(vectors)
    return dict(zip(vocabulary, fitted.coefficients.toArray().tolist(), strict=True)), float(fitted.intercept)


def score(text: Column, weights: dict[str, float], intercept: float) -> Column:
    """The probability that a text is toxic; NULL and empty texts get that of a text without known terms."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        sums = [intercept + sum(weights[t] for t in terms(x) & weights.keys()) for x in texts]
        return pd.Series([1 / (1 + math.exp(-max(-500.0, s))) for s in sums], dtype="float64")

    return scored(text)


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with their labels, without the fifth of documents that is held out."""
    known = labels.select("doc_id", "toxic").filter("toxic is not null")
    return docs.select("doc_id", "text").filter(~held_out(F.col("doc_id"))).join(known, "doc_id").select("text", "toxic")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from a score of 0.5) of every row of ``docs``."""
    weights, intercept = train(docs, labelled_texts(docs, labels))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text"), weights, intercept).alias("score"))
    return scored.select("*", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that aren't predicted to be toxic, with all their columns."""
    weights, intercept = train(docs, labelled_texts(docs, labels))
    return docs.filter(score(F.col("text"), weights, intercept) < 0.5)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document of a folder."""
    return score_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
