"""Approximate summaries for dashboards over very large scan histories.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna for quantiles)
keep a small fixed-size state per group, merged map-side, so their cost does
not grow with the rows of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorpace.functions import week_start
from floorpace.operators.joins import derived_join
from floorpace.operators.measures import countable


def approx_distinct_lpns_daily(box: DataFrame, dest: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct pallet labels per scan table and day (HyperLogLog++).

    With a relative standard deviation of 1% the estimates stay within 5%
    of the exact count.
    """
    s = (box.select(F.lit("box").alias("kind"), "lpn", "moved_at")
         .unionByName(dest.select(F.lit("dest").alias("kind"), "lpn", "moved_at")))
    return (s.groupBy("kind", F.to_date("moved_at").alias("day"))
            .agg(F.approx_count_distinct("lpn", rsd).cast("double").alias("labels")))


def approx_rate_quantiles(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of moves per hour per week (rows with hours only).

    ``accuracy`` bounds the rank error to n / accuracy.
    """
    q = F.percentile_approx("moves_per_hour", [0.5, 0.9], accuracy)
    return (daily.filter(F.col("effective_hours") > 0)
            .groupBy(week_start("day").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("week_start", "n", F.col("_q")[0].cast("decimal(8,2)").alias("p50"),
                    F.col("_q")[1].cast("decimal(8,2)").alias("p90")))


def top_scanners(stored_box: DataFrame, stored_dest: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Logins holding at least ``min_share`` of a kind's countable scans.

    Counts per login are exact: partial aggregation leaves one row per
    (task, login), so even a shared terminal with a third of all scans costs
    nothing extra. The per-kind totals are a tiny aggregate joined back.
    """
    s = (countable(stored_box).select(F.lit("box").alias("kind"), "username")
         .unionByName(countable(stored_dest).select(F.lit("dest").alias("kind"), "username")))
    per_login = s.groupBy("kind", F.upper("username").alias("username")).agg(F.count(F.lit(1)).alias("n"))
    totals = per_login.groupBy("kind").agg(F.sum("n").alias("_total"))
    return (derived_join(per_login, totals, "kind", "inner")
            .filter(F.col("n") >= F.col("_total") * F.lit(min_share))
            .select("kind", "username", F.col("n").cast("double").alias("est_scans")))
