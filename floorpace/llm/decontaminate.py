"""Benchmark decontamination by question templates.

A question can leak into a corpus with other numbers, names and units. Both
sides are therefore rewritten to templates: a number, a capitalised name of one or
more words and a unit after a number each become a typed placeholder. Windows
of template words are hash-joined, and a match counts only where the values in
the placeholders are consistent: one value of the question always stands for
one value in the document. Words may be added or left out between matches.
Everything here is DataFrame operations.

NULL and empty texts match nothing. A benchmark item of fewer words than a
window is one window of all its words, and documents are searched for windows of
that length too. Windows that are mostly placeholders say little about a
question; an item that has no others is found by them where all values are equal.
Repeated rows each get their result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from floorpace.llm.shingles import windows

WINDOW_WORDS = 8
#: Share of an item's words that have to lie in windows which a document holds, in place up to some words more or less.
COVERAGE = 0.7
SHIFT_WORDS = 4
#: Benchmark windows that are broadcast at once; more are joined in several passes.
BROADCAST_WINDOWS = 1_000_000

UNITS = ("mm cm dm m km in ft yd mi mg g kg t lb oz ml cl l s sec min h hr hours minutes seconds days weeks months "
         "years meters metres kilometers kilometres miles feet inches grams kilograms pounds liters litres gallons "
         "dollars euros cents percent degrees").split()
#: Words that often begin a sentence and are no names there.
OPENERS = ("A After All Also An And Another Are As At Before Both But By Can Consider Did Do Does During Each Every Find For From Given Has Have "
           "He Her His How If In Is It Its Let No Not Now Of On One Only Or Our She Since So Some Suppose That The Their Then There These They "
           "This Those To Two Under Was We Were What When Where Which While Who Whose Why Will With You Your "
           "Le La Les Un Une Des Du De Il Elle Ils Elles On Ce Cette Quel Quelle Si Dans Pour Que Qui Comment Combien "
           "El Los Las Una Unos En Con Para Por Si Es Se Su Como Cuando Cual Cuanto "
           "Der Die Das Ein Eine Es Er Sie Wir Ich Wie Was Wer Wo Wenn Im Am Auf Mit Von Zu Und").split()
#: Signs that mark a word as the value of a placeholder; they can't be part of a word.
NUMBER, NAME, UNIT = "#", "@", "~"


def template_words(text: Column) -> Column:
    """The words of a text in lower case; values of placeholders start with their type's sign."""
    t = F.regexp_replace(F.coalesce(text, F.lit("")), r"[#@~]", " ")
    # Looked up from the capital on, and only there.
    opener = rf"(?<!(?=(?:{'|'.join(sorted(set(OPENERS)))})(?!\p{{L}})).)"
    t = F.regexp_replace(t, rf"(\p{{Lu}}(?:(?<=[\p{{Ll}},;] .)\p{{L}}+|(?<![\p{{L}}\p{{N}}].){opener}\p{{Ll}}++))", NAME + "$1")
    t = F.regexp_replace(t, rf" {NAME}(?<={NAME}\p{{L}}{{1,40}} {NAME})", "_")
    number = rf"(\p{{N}}(?<![\p{{L}}\p{{N}}].)\p{{N}}*)(?:[.,](\p{{N}}+))*(?:\s?({'|'.join(UNITS)})(?![\p{{L}}\p{{N}}]))?"
    t = F.when(t.rlike(r"\p{N}"), F.regexp_replace(t, number, f" {NUMBER}$1_$2 {UNIT}$3 ")).otherwise(t)
    return F.filter(F.split(F.lower(t), r"[^\p{L}\p{N}#@~_]+"), lambda w: ~w.isin("", "_", UNIT, NUMBER, NAME))


def _windows(df: DataFrame, keep: list[Column], prefix: str, width: int) -> DataFrame:
    """A row for each template window: its hash, its place and ``marks``, all words of the text with "" for those that are no values."""
    is_value = lambda w: F.substring(w, 1, 1).isin(NUMBER, NAME, UNIT)
    kind = lambda w: F.when(is_value(w), F.xxhash64(F.substring(w, 1, 1))).otherwise(F.xxhash64(w))
    words = df.select(*keep, template_words(F.col("text")).alias("words"))
    # As columns of their own, the arrays are exploded and joined in one compiled loop.
    listed = words.select("*", windows(F.transform("words", kind), width).alias("windows"),
                          F.transform("words", lambda w: F.when(is_value(w), w).otherwise("")).alias("marks")).drop("words")
    # A plain explode would first compute the templates of all texts once more, to leave out those without words.
    every = listed.select("*", F.posexplode_outer("windows").alias(f"{prefix}_at", "window")).drop("windows")
    return every.filter("window IS NOT NULL")


def _values(at: str, width: int) -> Column:
    """The placeholder values of one window, in order.

    This has to stay free of lambdas: Spark then cuts the values out in the loop that
    finds the hits, instead of keeping a copy of the whole text for each hit.
    """
    return F.array_remove(F.slice("marks", F.col(at) + 1, width), "")


def _item_windows(benchmark: DataFrame, length: int, width: int) -> DataFrame:
    """The windows by which items are found: of items of ``length`` words, or of at least so many if it is the ``width``."""
    items = _windows(benchmark.filter("item_id is not null"), [F.col("item_id")], "item", length)
    items = items.filter(F.size("marks") >= length if length == width else F.size("marks") == length).select(
        "item_id", "item_at", "window", _values("item_at", length).alias("item_values"), F.lit(length).alias("length"))
    telling = F.size("item_values") <= length // 2
    items = items.withColumn("literal", ~F.max(telling).over(W.partitionBy("item_id")))
    return items.filter(telling | F.col("literal"))


def _words_in(windows: Column, length: Column) -> Column:
    """How many words of an item lie in some of its windows; ``windows`` has their first words."""
    return F.size(F.array_distinct(F.flatten(F.transform(windows, lambda at: F.sequence(at, at + length - 1)))))


def find_leaks(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, coverage: float = COVERAGE,
               at_once: int = BROADCAST_WINDOWS) -> DataFrame:
    """Documents that hold a benchmark item, verbatim or with other values.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns
    don't matter. Returns a row for each document and item found: doc_id,
    text_hash (tells documents apart whose doc_id is NULL or repeated), item_id,
    at (word where the item starts), matched and item_words (words in windows that
    match, and in all windows), changed_values (placeholders whose value differs; 0
    for a verbatim copy).

    The benchmark's windows are broadcast after a count. Beyond ``at_once`` of
    them they are joined in several passes over the documents, each with a part
    of the windows, so memory stays bounded and no window is left out.
    """
    short = benchmark.filter("item_id is not null").select(F.size(template_words(F.col("text"))).alias("n")).distinct()
    lengths = [width, *sorted(r.n for r in short.filter((F.col("n") > 0) & (F.col("n") < width)).collect())]
    by_length = {n: _item_windows(benchmark, n, width) for n in lengths}
    sizes = reduce(DataFrame.unionByName, by_length.values()).groupBy("item_id").agg(
        _words_in(F.collect_set("item_at"), F.max("length")).alias("item_words"))
    hits = None
    for length, items in by_length.items():
        passes = -(-max(1, items.count()) // at_once)
        for k in range(passes):
            part = items.filter(F.pmod("window", F.lit(passes)) == k) if passes > 1 else items
            found = (_windows(docs, [F.col("doc_id"), F.xxhash64("text").alias("text_hash")], "doc", length)
                     .join(F.broadcast(part), "window")
                     .select("doc_id", "text_hash", "item_id", "item_at", (F.col("doc_at") - F.col("item_at")).alias("at"),
                             "length", "literal", "item_values", _values("doc_at", length).alias("doc_values")))
            hits = found if hits is None else hits.unionByName(found)
    # Places that differ by up to SHIFT_WORDS are together in one of two overlapping stretches at least.
    near = [F.floor((F.col("at") + shift) / (2 * SHIFT_WORDS)) * 2 + i for i, shift in enumerate((0, SHIFT_WORDS))]
    hits = hits.withColumn("near", F.explode(F.array(*near)))
    place = ["doc_id", "text_hash", "item_id", "near"]
    # The values of a place are those of one item, so the set is as small as the item.
    # As a filter, the comparison would move into the join and copy the words of every window.
    holds = ~F.col("literal") | (F.col("item_values") == F.col("doc_values"))
    pairs = F.array_distinct(F.flatten(F.collect_set(F.when(holds, F.arrays_zip("item_values", "doc_values")))))
    matched = hits.groupBy(*place).agg(F.collect_set(F.when(holds, F.col("item_at"))).alias("windows"), F.max("length").alias("length"),
                                       F.min("at").alias("at"), pairs.alias("pairs"))
    matched = matched.withColumn("matched", _words_in(F.col("windows"), F.col("length")))
    consistent = F.size(F.array_distinct(F.transform("pairs", lambda p: p["item_values"]))) == F.size("pairs")
    changed = F.size(F.filter("pairs", lambda p: p["item_values"] != p["doc_values"]))
    whole = (matched.join(sizes, "item_id")
             .filter(consistent & (F.col("matched") >= coverage * F.col("item_words")))
             .select("doc_id", "text_hash", "item_id", "at", "matched", "item_words", changed.alias("changed_values")))
    # An item that a document repeats is reported once, where it matches best.
    best = F.max(F.struct("matched", (-F.col("at")).alias("first"), "item_words", "changed_values")).alias("b")
    return whole.groupBy("doc_id", "text_hash", "item_id").agg(best).select(
        "doc_id", "text_hash", "item_id", (-F.col("b.first")).alias("at"), "b.matched", "b.item_words", "b.changed_values")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    leaks = find_leaks(docs, benchmark).select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash")).distinct()
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["__id"]) & (F.xxhash64(docs["text"]) == leaks["__hash"]), "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder's tables that holds a benchmark item."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
