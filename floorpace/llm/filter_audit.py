"""How quality filters interact: what each removes, depending on the order in which they run.

Every document is judged by all filters once. What any order of them removes
follows from the counts of each set of failed filters, so the documents are read
once for all orders, and for each part of the corpus no more rows than there are
sets remain.

=== ====================================================================
A   fewer than 100 words
B   less than 80 % of the words are different ones
C   more than 10 % of the characters are the letters A to Z
D   one of the characters # $ % & * |
E   a document with a smaller doc_id has the same text, anywhere in the table
=== ====================================================================

Words are runs of characters other than ASCII white space. NULL texts count as
empty, a NULL language as an empty string. Documents without an id are never
copies, nor originals. Repeated rows count each; of repeated labels any counts.
An empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floorpace.llm.text_tries import FirstCopies, marked_copies
from floorpace.llm.words import Words, count_characters, slices
from floorpace.shared import stored

FILTERS = "ABCDE"
LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"


def failed_filters(docs: DataFrame) -> DataFrame:
    """doc_id, part and ``failed`` (the letters of the failed filters) of each document."""
    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        copies = FirstCopies()
        for batch in slices(batches, "text"):
            texts = batch["text"]
            words = Words(texts)
            n = words.count()
            fails = [n < LEAST_WORDS, words.count_distinct() * 100 < n * LEAST_DISTINCT_PERCENT,
                     count_characters(texts, CAPITALS) * 100 > np.asarray(pc.utf8_length(texts)) * MOST_CAPITALS_PERCENT,
                     count_characters(texts, SYMBOLS) > 0]
            copy = np.array([copies.has_smaller(t.as_py(), k) for t, k in zip(texts, batch["doc_id"].to_pylist(), strict=True)], dtype=bool)
            letters = ["".join(f for f, fail in zip(FILTERS, row) if fail) for row in zip(*fails, copy)]
            # Only texts that may be the first of their kind go on to the tries.
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["part"], pa.array(letters, pa.string()),
                                              texts.take(pa.array(np.arange(len(copy)), mask=copy))],
                                             ["doc_id", "part", "failed", "text"])

    rows = docs.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    schema = T.StructType([rows.schema["doc_id"], *[T.StructField(c, T.StringType()) for c in ("part", "failed", "text")]])
    known = stored(rows.mapInArrow(judged, schema), "judged")
    open_ones = marked_copies(known.filter("text IS NOT NULL"), "doc_id")
    letter = F.when(F.col("copy"), F.lit("E")).otherwise("")
    return known.filter("text IS NULL").drop("text").unionByName(
        open_ones.select("doc_id", "part", F.concat("failed", letter).alias("failed")))


def audit(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """For each part, order of the filters and step: what the step's filter keeps, removes and would have removed.

    ``failed`` has a row for each document (doc_id, part, failed), ``labels`` its
    quality and toxic marks where they are known.
    """
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    sets = failed.join(known, "doc_id", "left").groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    orders = F.array(*[F.lit("".join(p)) for p in permutations(FILTERS)])
    steps = (sets.select("*", F.explode(orders).alias("filter_order"))
             .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
             .withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1))))
    before = F.substring("filter_order", F.lit(1), F.col("step") - 1)
    reached = F.expr("translate(before, failed, '')") == F.col("before")
    fails = F.contains("failed", "filter")
    total = lambda n, when: F.coalesce(F.sum(F.when(when, F.col(n))), F.lit(0)).cast("long")
    counts = steps.withColumn("before", before).withColumns({"reached": reached, "fails": fails}).groupBy(
        "part", "filter_order", "step", "filter").agg(
        total("n", F.col("reached") & ~F.col("fails")).alias("kept"), total("n", F.col("reached") & F.col("fails")).alias("removed"),
        total("n", ~F.col("reached") & F.col("fails")).alias("redundant"), total("n", F.col("failed") == F.col("filter")).alias("unique_fails"),
        total("good", F.col("reached") & F.col("fails")).alias("good_lost"),
        total("toxic", F.col("reached") & F.col("fails")).alias("toxic_lost"))
    # One row for each order: 120 in a window.
    shapley = F.sum("removed").over(W.partitionBy("part", "filter")).cast("long")
    return counts.withColumn("shapley", shapley).select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                                                        "good_lost", "toxic_lost", "shapley")


def document_filters(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all documents of a folder, by language."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return audit(failed_filters(docs), spark.read.parquet(f"{folder}/labels.parquet"))


#: The same counts from SQL over ``documents`` and ``labels``.
FILTER_ORDERS_SQL = r"""
WITH d AS (SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS t,
                  regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w FROM documents),
first AS (SELECT t, min(doc_id) AS first_id FROM d GROUP BY t),
f AS (SELECT part, quality = 1 AS good, toxic = 1 AS bad, [len(w) < 100, 100 * len(list_distinct(w)) < 80 * len(w),
             100 * len(regexp_replace(t, '[^A-Z]', '', 'g')) > 10 * length(t), regexp_matches(t, '[#$%&*|]'), doc_id > first_id] AS fails
      FROM d JOIN first USING (t) LEFT JOIN labels USING (doc_id)),
s AS (SELECT part, fails, count(*) AS n, count_if(good) AS good, count_if(bad) AS bad FROM f GROUP BY ALL),
i AS (SELECT unnest(range(1, 6)) AS k),
o AS (SELECT [a.k, b.k, c.k, d.k, e.k] AS o FROM i a, i b, i c, i d, i e WHERE len(list_distinct([a.k, b.k, c.k, d.k, e.k])) = 5),
x AS (SELECT part, array_to_string(list_transform(o, lambda z: chr((64 + z)::INT)), '') AS filter_order, k AS step, o[k] AS filter, n, good, bad,
             fails[o[k]] AS hit, NOT list_bool_or(list_transform(o[:k - 1], lambda z: fails[z]) || [false]) AS reached,
             len(list_filter(fails, lambda z: z)) = 1 AS alone FROM s, o, i),
c AS (SELECT part, filter_order, step, filter, sum(if(reached AND NOT hit, n, 0)) AS kept, sum(if(reached AND hit, n, 0)) AS removed,
             sum(if(hit AND NOT reached, n, 0)) AS redundant, sum(if(hit AND alone, n, 0)) AS unique_fails,
             sum(if(reached AND hit, good, 0)) AS good_lost, sum(if(reached AND hit, bad, 0)) AS toxic_lost FROM x GROUP BY ALL)
SELECT part, filter_order, step::INT AS step, kept::BIGINT AS kept, removed::BIGINT AS removed, redundant::BIGINT AS redundant,
       unique_fails::BIGINT AS unique_fails, good_lost::BIGINT AS good_lost, toxic_lost::BIGINT AS toxic_lost,
       sum(removed) OVER (PARTITION BY part, filter)::BIGINT AS shapley FROM c
"""
