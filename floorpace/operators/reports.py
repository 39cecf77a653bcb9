"""Reports over the daily productivity view: weeks, months, trends, bonus periods.

All of them are plain aggregates whose partial step runs before the shuffle,
so a report over months of history moves one row per (task, group).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floorpace.functions import bonus_period_end, bonus_period_start, moves_per_hour, ratio_2dp, week_start
from floorpace.operators.daily import MEASURES
from floorpace.operators.joins import derived_join, lookup_join
from floorpace.settings import DEFAULT_RULES, Rules

HOURS_SUM = T.DecimalType(15, 2)


def _hours_and_rate(df: DataFrame) -> DataFrame:
    """Rate of summed moves over summed hours (NULL hours are skipped in the sum)."""
    return df.withColumn("moves_per_hour", moves_per_hour("total_moves", "effective_hours"))


def _sum_hours() -> F.Column:
    return F.sum("effective_hours").cast(HOURS_SUM).alias("effective_hours")


def weekly_productivity(daily: DataFrame) -> DataFrame:
    """Each worker's days rolled into ISO weeks starting Monday."""
    agg = daily.groupBy("username", week_start("day").alias("week_start")).agg(
        F.count(F.lit(1)).alias("days"),
        *[F.sum(m).cast("long").alias(m) for m in MEASURES],
        F.sum("total_moves").cast("long").alias("total_moves"),
        _sum_hours())
    return _hours_and_rate(agg)


def productivity_trend_daily(daily: DataFrame) -> DataFrame:
    """Team-wide daily series: workers, moves, hours and the rate of the sums."""
    agg = daily.groupBy("day").agg(F.count(F.lit(1)).alias("workers"),
                                   F.sum("total_moves").cast("long").alias("total_moves"),
                                   _sum_hours())
    return _hours_and_rate(agg)


def productivity_trend_weekly(daily: DataFrame) -> DataFrame:
    """Team-wide weekly series; workers counts distinct logins of the week."""
    agg = daily.groupBy(week_start("day").alias("week_start")).agg(
        F.countDistinct("username").alias("workers"),
        F.sum("total_moves").cast("long").alias("total_moves"),
        _sum_hours())
    return _hours_and_rate(agg)


def worker_month_summary(daily: DataFrame) -> DataFrame:
    """Monthly productivity per worker by calendar month."""
    agg = daily.groupBy("username", F.year("day").alias("year"), F.month("day").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("total_moves").cast("long").alias("total_moves"),
        _sum_hours())
    return _hours_and_rate(agg)


def role_productivity_daily(daily: DataFrame) -> DataFrame:
    """Daily productivity per role (upper-cased, trimmed; NULL is its own group)."""
    agg = daily.groupBy("day", F.upper(F.trim("role")).alias("role")).agg(
        F.count(F.lit(1)).alias("workers"),
        F.sum("total_moves").cast("long").alias("total_moves"),
        _sum_hours())
    return _hours_and_rate(agg)


def unscheduled_days(daily: DataFrame) -> DataFrame:
    """Worker-days with moves but no positive effective hours (their rate shows 0)."""
    return (daily.filter((F.col("total_moves") > 0)
                         & (F.col("effective_hours").isNull() | (F.col("effective_hours") <= 0)))
            .select("username", "day", "weekday", "total_moves", "effective_hours"))


def log_lines_daily(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """IN and OUT shift-log lines per day (flow upper-cased, not trimmed)."""
    return (log.filter(F.col("day").isNotNull()
                       & F.upper("flow").isin(rules.flow_in, rules.flow_out))
            .groupBy("day").agg(F.count(F.lit(1)).alias("lines")))


def apply_note_changes(note_edits: DataFrame) -> DataFrame:
    """The one-note-per-day table after a batch of edits; a NULL note deletes.

    The latest edit of a day wins (edit time, then edit id).
    """
    latest = note_edits.groupBy("day").agg(
        F.max(F.struct("edited_at", "edit_id", "note", "author")).alias("e"))
    return (latest.filter(F.col("e.note").isNotNull())
            .select("day", F.col("e.note").alias("note"), F.col("e.author").alias("author"),
                    F.col("e.edited_at").alias("updated_at")))


def dashboard_trend(trend: DataFrame, lines: DataFrame, notes: DataFrame,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The daily trend with the day's log-line count (0 when none) and note."""
    out = derived_join(trend, lines.select("day", "lines"), "day", "left")
    out = derived_join(out, notes.select("day", "note"), "day", "left")
    return out.select("day", "workers", "total_moves", "effective_hours", "moves_per_hour",
                      F.coalesce("lines", F.lit(0).cast("long")).alias("log_lines"), "note")


def with_bonus_period(daily: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    start = bonus_period_start("day", rules)
    return daily.withColumns({"period_start": start, "period_end": bonus_period_end(start)})


def bonus_period_totals(daily: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each worker's moves and days per bonus period (16th to the next 15th)."""
    return (with_bonus_period(daily, rules)
            .groupBy("period_start", "period_end", "username")
            .agg(F.count(F.lit(1)).alias("days"),
                 F.sum("total_moves").cast("long").alias("total_moves")))


def period_credit_breakdown(daily: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """A worker's bonus-period total split into its four sources."""
    return (with_bonus_period(daily, rules)
            .groupBy("period_start", "period_end", "username")
            .agg(*[F.sum(m).cast("long").alias(m) for m in MEASURES],
                 F.sum("total_moves").cast("long").alias("total_moves")))


def with_rank(totals: DataFrame, moves: str, name: str, within: tuple[str, ...] = ("period_start",)) -> DataFrame:
    """Add a worker's rank by ``moves`` within the bonus period; ties share a rank, NULL moves have none.

    rank = 1 + number of workers of the period (or of the group that ``within``
    names) with strictly more. It is computed on the histogram of totals per period (one row per distinct total),
    so the window that accumulates counts sorts distinct totals, not every
    worker-row, and the ranks are joined back by (period, total).
    """
    hist = totals.filter(F.col(moves).isNotNull()).groupBy(*within, moves).agg(F.count(F.lit(1)).alias("_n"))
    above = Window.partitionBy(*within).orderBy(F.desc(moves)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(*within, moves, (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int").alias(name))
    return derived_join(totals, ranks, [*within, moves], "left")


def bonus_ranking(totals: DataFrame, workers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Workers ranked by moves within each bonus period; ties share a rank."""
    names = workers.select(F.upper("username").alias("username"), "name")
    ranked = lookup_join(with_rank(totals, "total_moves", "rank"), names, "username", "left", rules)
    return (ranked.select("period_start", "period_end", "username", "name", "total_moves", "days", "rank")
            .orderBy("period_start", "rank", "username"))


def bonus_absences(daily: DataFrame, workers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each active worker's absences in each bonus period.

    A work day is one with positive effective hours in anyone's row; a worker is
    present with any row of their own on it. Workers who never appear are absent
    all the time. Periods are few, so they reach the workers as one array, and a
    worker's days of one period are at most 31.
    """
    work_days = (daily.filter(F.col("effective_hours") > 0)
                 .select(bonus_period_start("day", rules).alias("period_start"), "day").distinct())
    in_order = Window.partitionBy("period_start").orderBy("day")
    numbered = work_days.withColumn("nth", F.row_number().over(in_order))
    present = (derived_join(daily.select("username", "day").distinct(), numbered, "day", "inner")
               .groupBy("period_start", "username")
               .agg(F.count(F.lit(1)).alias("days_present"), F.max("day").alias("last_present"),
                    F.sort_array(F.collect_list("nth")).alias("nths")))
    periods = work_days.groupBy("period_start").agg(F.count(F.lit(1)).alias("work_days"))
    listed = periods.agg(F.collect_list(F.struct("period_start", "work_days"))).scalar()
    active = (workers.filter(F.col("status") == F.lit(rules.status_active))
              .select(F.upper("username").alias("username")).distinct())
    out = derived_join(active.select("username", F.inline(listed)), present, ["period_start", "username"], "left")
    # Places of the days present, between one before the first work day and one after the last.
    seen = F.coalesce("nths", F.array().cast("array<int>"))
    absent = F.zip_with(F.concat(seen, F.array((F.col("work_days") + 1).cast("int"))), F.concat(F.array(F.lit(0)), seen),
                        lambda here, before: here - before - 1)
    days_present = F.coalesce("days_present", F.lit(0).cast("long"))
    return out.select("period_start", "username", "work_days", days_present.alias("days_present"),
                      (F.col("work_days") - days_present).alias("days_absent"),
                      F.array_max(absent).cast("long").alias("longest_absence"), "last_present")


def log_scan_reconciliation(log: DataFrame, box: DataFrame, dest: DataFrame,
                            rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Typed pallets beside scanned labels for each day and client.

    Clients are compared upper-cased without outer blanks; a blank one is
    unknown (NULL), a group of its own. Repeated uploads count once, since
    labels are distinct; ``repeated_lines`` are log lines typed more than once.
    """
    client = lambda c: F.nullif(F.trim(F.upper(c)), F.lit(""))
    flow, zero = F.trim(F.upper("flow")), F.lit(0).cast("long")
    typed = F.coalesce(F.col("pallets").cast("long"), zero) * F.col("n")
    lines = (log.filter(F.col("day").isNotNull() & flow.isin(rules.flow_in, rules.flow_out))
             .groupBy("day", "flow", "client", "pallets", "received_by", "dispatched_by").agg(F.count(F.lit(1)).alias("n"))
             .select("day", client("client").alias("client"),
                     F.when(flow == rules.flow_out, typed).otherwise(zero).alias("log_out"),
                     F.when(flow == rules.flow_in, typed).otherwise(zero).alias("log_in"),
                     (F.col("n") - 1).alias("repeated_lines"), zero.alias("dest_labels"), zero.alias("box_labels")))

    def labels(scans: DataFrame, measure: str) -> DataFrame:
        one = F.col("lpn").isNotNull().cast("long")
        return (scans.select(F.to_date("moved_at").alias("day"), client("owner").alias("client"), "lpn").distinct()
                .select("day", "client", *[(one if m == measure else zero).alias(m) for m in lines.columns[2:]]))

    every = lines.unionByName(labels(dest, "dest_labels")).unionByName(labels(box, "box_labels"))
    return every.groupBy("day", "client").agg(*[F.sum(m).alias(m) for m in lines.columns[2:]])


def hourly_moves_profile(stored_box: DataFrame, stored_dest: DataFrame) -> DataFrame:
    """Valid moves by scan kind, ISO weekday and hour of day, for staffing.

    ``moves`` counts valid stored scans (in or out of the shift); ``days`` is
    the number of dates with such scans in that weekday and hour, so
    ``moves_per_day`` is the typical load of that hour. Two plain aggregates:
    (kind, day, hour) first, then the profile.
    """
    s = (stored_box.select(F.lit("box").alias("kind"), "day", "moved_at", "is_valid")
         .unionByName(stored_dest.select(F.lit("dest").alias("kind"), "day", "moved_at", "is_valid")))
    per_day = (s.filter("is_valid").groupBy("kind", "day", F.hour("moved_at").alias("hour"))
               .agg(F.count(F.lit(1)).alias("_n")))
    return (per_day.groupBy("kind", (F.weekday("day") + 1).cast("int").alias("weekday"), "hour")
            .agg(F.sum("_n").cast("long").alias("moves"), F.count(F.lit(1)).alias("days"))
            .withColumn("moves_per_day", ratio_2dp("moves", "days")))
