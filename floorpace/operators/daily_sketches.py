"""Distinct labels and typical rates of any range of days, from small daily summaries.

A day's summary has a fixed size however many scans the day has: a HyperLogLog
sketch of the labels of each scan table and a KLL sketch of the hourly rates.
Sketches of several days merge into that of all of them, so a label seen on two days
counts once. Labels come within about 1 % of the exact number, quantiles within
0.5 % of the rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorpace.functions import bonus_period_start, week_start
from floorpace.operators.joins import derived_join
from floorpace.settings import DEFAULT_RULES, Rules

#: A label sketch has 2 to this power registers of one byte.
LABEL_BITS = 14
#: Size of a rate sketch; its rank error falls in line with it.
RATE_SIZE = 800

LABELS = {"box_labels": "box", "dest_labels": "dest"}


def daily_summaries(box: DataFrame, dest: DataFrame, daily: DataFrame) -> DataFrame:
    """One row per day with scans or productivity: label sketches, the rows with hours, and a sketch of their rates."""
    scans = box.select(F.lit("box").alias("kind"), "lpn", "moved_at").unionByName(dest.select(F.lit("dest").alias("kind"), "lpn", "moved_at"))
    # Hashed first, since sketches leave out empty strings.
    label = lambda kind: F.when((F.col("kind") == kind) & F.col("lpn").isNotNull(), F.xxhash64("lpn"))
    labels = scans.filter("moved_at IS NOT NULL").groupBy(F.to_date("moved_at").alias("day")).agg(
        *[F.hll_sketch_agg(label(kind), LABEL_BITS).alias(name) for name, kind in LABELS.items()])
    cents = F.when(F.col("effective_hours") > 0, (F.col("moves_per_hour") * 100).cast("long"))
    rates = daily.groupBy("day").agg(F.count(cents).alias("n"), F.kll_sketch_agg_bigint(cents, RATE_SIZE).alias("rates"))
    return derived_join(labels, rates, "day", "full")


def range_figures(summaries: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Labels and rates of every week and bonus period, from the summaries alone."""
    grains = {"week": week_start("day"), "bonus_period": bonus_period_start("day", rules)}
    ranges = F.explode(F.array(*[F.struct(F.lit(g).alias("grain"), start.alias("range_start")) for g, start in grains.items()]))
    merged = summaries.select("*", ranges.alias("r")).groupBy("r.grain", "r.range_start").agg(
        *[F.hll_union_agg(name).alias(name) for name in LABELS], F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n"),
        F.kll_merge_agg_bigint("rates", RATE_SIZE).alias("rates"))
    rate = lambda share: F.when(F.col("n") > 0, F.kll_sketch_get_quantile_bigint("rates", F.lit(share)) / 100)
    count = lambda name: F.coalesce(F.hll_sketch_estimate(name), F.lit(0)).cast("double").alias(name)
    return merged.select("grain", "range_start", *[count(name) for name in LABELS], "n", rate(0.5).alias("p50"), rate(0.9).alias("p90"))
