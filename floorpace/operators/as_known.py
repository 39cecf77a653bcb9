"""Figures as they were known at a time: what later uploads have changed.

A stored scan carries the time of its first upload, so one pass over the stored
scans gives the figures of any number of earlier moments. The shift log and the
master tables have no such times; they count as they are now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorpace.functions import bonus_period_end, bonus_period_start, moves_per_hour, week_start
from floorpace.operators.bonus import part_of_pot, workers_pot
from floorpace.operators.daily import MEASURES, active_workers, credit_rows, effective_hours
from floorpace.operators.joins import derived_join, lookup_join
from floorpace.operators.reports import HOURS_SUM, with_rank
from floorpace.settings import DEFAULT_RULES, Rules


def reported_days(days: DataFrame, workers: DataFrame, schedule: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The (username, day) rows of active workers, with the day's effective hours; repeats as in the daily view."""
    hours = effective_hours(schedule).select("weekday", "effective_hours")
    active = lookup_join(days, active_workers(workers, rules).select("username"), "username", "inner", rules)
    return lookup_join(active.withColumn("weekday", F.weekday("day") + 1), hours, "weekday", "left", rules)


def bonus_adjustments(box: DataFrame, dest: DataFrame, log: DataFrame, aliases: DataFrame, workers: DataFrame,
                      schedule: DataFrame, pools: DataFrame, staff: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each worker's moves, rank and payout of a bonus period when it was closed, and now.

    ``box`` and ``dest`` are stored scans. A period is closed at the start of day
    ``rules.period_close_day`` of the month in which it ends. Payouts follow the rule of
    ``bonus_payouts`` with the month's present pool. A worker without a late scan
    can be adjusted too, since all share one pool.
    """
    start = bonus_period_start("day", rules)
    closed_at = F.date_add(F.trunc(bonus_period_end(start), "month"), rules.period_close_day - 1).cast("timestamp_ntz")
    in_time = F.col("loaded_at").isNull() | (F.col("loaded_at") < closed_at)
    moves = sum((F.coalesce(m, F.lit(0)) for m in MEASURES[1:]), F.coalesce(MEASURES[0], F.lit(0)))
    days = credit_rows(box, dest, log, aliases, rules, arrival=True).groupBy("username", "day").agg(
        F.sum(F.when(in_time, moves)).alias("closed"), F.sum(moves).alias("present"))
    totals = reported_days(days, workers, schedule, rules).groupBy(start.alias("period_start"), "username").agg(
        F.sum("closed").alias("closed"), F.sum("present").alias("present"))
    ranked = with_rank(with_rank(totals, "closed", "closed_rank"), "present", "present_rank")
    month = [F.year("period_start").alias("year"), F.month("period_start").alias("month")]
    # Joined by period: a few rows for each year of history.
    every = totals.groupBy("period_start").agg(F.sum("closed").alias("all_closed"), F.sum("present").alias("all_present"))
    every = derived_join(every.select("*", *month), workers_pot(pools, staff), ["year", "month"], "left")
    paid = lambda moves, of: F.when(F.col("pot").isNotNull(), F.coalesce(part_of_pot("pot", moves, of), F.lit(0))).cast("decimal(14,2)")
    return derived_join(ranked, every, "period_start", "inner").select(
        "period_start", "username", F.coalesce("closed", F.lit(0)).alias("closed_moves"), F.col("present").alias("present_moves"),
        "closed_rank", "present_rank", paid("closed", "all_closed").alias("closed_payout"),
        paid("present", "all_present").alias("present_payout")).withColumn(
        "adjustment", (F.col("present_payout") - F.col("closed_payout")).cast("decimal(14,2)"))


def weekly_history(box: DataFrame, dest: DataFrame, box_uploads: DataFrame, dest_uploads: DataFrame, log: DataFrame,
                   aliases: DataFrame, workers: DataFrame, schedule: DataFrame, history: DataFrame,
                   rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The rows that a history of weekly figures gains: each week as it was known at the end of a refresh date.

    Refresh dates are those on which scans were uploaded; each covers the weeks that
    its uploads touch, repeated rows included. Dates that ``history`` has already are
    left out, and changes are counted from its latest row of the same worker and week.

    All dates are computed together: what each date adds to a worker's week is
    summed up in order of arrival, so no view is built for a single date.
    """
    added = credit_rows(box, dest, log, aliases, rules, arrival=True).groupBy(
        "username", "day", F.greatest(F.to_date("loaded_at"), "day").alias("at")).agg(
        *[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in MEASURES])
    # A worker's day has a row for each date on which some of its scans arrived.
    first = F.col("at") == F.min("at").over(Window.partitionBy("username", "day"))
    days = reported_days(added.withColumn("first", first), workers, schedule, rules)
    sums = ["days", *MEASURES, "effective_hours"]
    steps = days.groupBy("username", week_start("day").alias("week_start"), "at").agg(
        F.count_if("first").alias("days"), *[F.sum(m).alias(m) for m in MEASURES],
        F.sum(F.when(F.col("first"), F.col("effective_hours"))).cast(HOURS_SUM).alias("effective_hours"))
    loads = box_uploads.select("loaded_at", "moved_at").unionByName(dest_uploads.select("loaded_at", "moved_at"))
    refreshes = loads.select(F.to_date("loaded_at").alias("at"), week_start(F.to_date("moved_at")).alias("week_start")).distinct()
    refreshes = derived_join(refreshes, history.select(F.col("refreshed_on").alias("at")).distinct(), "at", "left_anti")
    marks = derived_join(steps.select("username", "week_start").distinct(), refreshes, "week_start", "inner")
    so_far = Window.partitionBy("username", "week_start").orderBy("at", "refresh").rowsBetween(Window.unboundedPreceding, 0)
    known = (steps.withColumn("refresh", F.lit(False)).unionByName(marks.withColumn("refresh", F.lit(True)), allowMissingColumns=True)
             .withColumns({c: F.sum(c).over(so_far) for c in sums}).filter("refresh AND days > 0"))
    total = sum((F.col(m) for m in MEASURES[1:]), F.col(MEASURES[0]))
    rows = known.withColumn("total_moves", total).select(
        F.col("at").alias("refreshed_on"), "username", "week_start", *sums[:-1], "total_moves",
        F.col("effective_hours").cast(HOURS_SUM).alias("effective_hours"), F.lit(True).alias("new"))
    earlier = history.select("refreshed_on", "username", "week_start", "total_moves", F.lit(False).alias("new"))
    by_date = Window.partitionBy("username", "week_start").orderBy("refreshed_on")
    return (rows.unionByName(earlier, allowMissingColumns=True).withColumn("previous_moves", F.lag("total_moves").over(by_date))
            .filter("new").withColumn("moves_per_hour", moves_per_hour("total_moves", "effective_hours"))
            .select("refreshed_on", "username", "week_start", *sums[:-1], "total_moves", "effective_hours", "moves_per_hour",
                    "previous_moves", (F.col("total_moves") - F.col("previous_moves")).alias("change")))
