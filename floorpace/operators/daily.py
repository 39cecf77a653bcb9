"""The core view: moves per effective hour for each active worker and day.

Four measures are credited per (login, day): countable box scans, countable
destination scans, OUT pallet credits and IN pallet credits. Rather than
building a key spine and left-joining four aggregates, every credit becomes a
row of one union that is aggregated once, so the plan has a single shuffle on
(login, day); workers and schedule are small lookups joined afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floorpace import schemas
from floorpace.functions import calendar_fields, effective_hours as hours_rule, moves_per_hour
from floorpace.operators.credits import inbound_credits, outbound_credits
from floorpace.operators.joins import small_side
from floorpace.operators.measures import countable
from floorpace.settings import DEFAULT_RULES, Rules

MEASURES = ["box_moves", "dest_moves", "pallets_out", "pallets_in"]


def effective_hours(schedule: DataFrame) -> DataFrame:
    """Schedule rows with effective hours = round(shift hours x efficiency, 2)."""
    return schedule.select("weekday", "day_name", "shift_hours", "efficiency",
                           hours_rule("shift_hours", "efficiency").alias("effective_hours"))


def active_workers(workers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Active workers keyed by upper-cased login, with their descriptive columns."""
    return (workers.filter(F.col("status") == F.lit(rules.status_active))
            .select(F.upper("username").alias("username"), "name", "role", "equipment", "factor"))


def longest_shifts(schedule: DataFrame) -> DataFrame:
    """The schedule with one row for each weekday, that with the most effective hours."""
    hours = F.coalesce(hours_rule("shift_hours", "efficiency"), F.lit(-1))
    return (schedule.groupBy("weekday").agg(F.max_by(F.struct(*schedule.columns), hours).alias("s"))
            .select("s.*"))


def credit_rows(stored_box: DataFrame, stored_dest: DataFrame, log: DataFrame,
                aliases: DataFrame, rules: Rules = DEFAULT_RULES, arrival: bool = False) -> DataFrame:
    """One row per credit: (username, day, box_moves, dest_moves, pallets_out, pallets_in).

    Each row carries one measure and NULL in the others; a scan counts 1. With
    ``arrival`` a scan's ``loaded_at`` comes too; log credits have none.
    """
    long = T.LongType()
    nul = F.lit(None).cast(long)
    one = F.lit(1).cast(long)

    def scans(df: DataFrame, measure: str) -> DataFrame:
        return countable(df).select(F.upper("username").alias("username"), "day",
                                    *[(one if m == measure else nul).alias(m) for m in MEASURES],
                                    *(["loaded_at"] if arrival else []))

    out = outbound_credits(log, aliases, rules).select(
        "username", "day", *[(F.col("pallets") if m == "pallets_out" else nul).alias(m) for m in MEASURES])
    inn = inbound_credits(log, aliases, rules).select(
        "username", "day", *[(F.col("pallets") if m == "pallets_in" else nul).alias(m) for m in MEASURES])
    return (scans(stored_box, "box_moves").unionByName(scans(stored_dest, "dest_moves"))
            .unionByName(out, allowMissingColumns=True).unionByName(inn, allowMissingColumns=True))


def worker_day_spine(stored_box: DataFrame, stored_dest: DataFrame, log: DataFrame,
                     aliases: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every (login, day) with a scan count or a log credit, before any worker filter.

    The keys of all credits are made distinct in one aggregate, instead of
    aggregating each measure and then merging four key sets.
    """
    return credit_rows(stored_box, stored_dest, log, aliases, rules).select("username", "day").distinct()


def daily_measures(credits: DataFrame) -> DataFrame:
    """The four measures per (login, day); a credit with NULL pallets still makes a row."""
    return credits.groupBy("username", "day").agg(
        *[F.coalesce(F.sum(m), F.lit(0).cast("long")).alias(m) for m in MEASURES])


def daily_productivity(stored_box: DataFrame, stored_dest: DataFrame, log: DataFrame,
                       aliases: DataFrame, workers: DataFrame, schedule: DataFrame,
                       rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Moves per effective hour for each active worker and day.

    Only active workers are reported (status is current, not historical). The
    weekday picks the schedule row; a missing weekday gives NULL hours and
    rate 0, and a repeated weekday repeats the row. The rate rounds hours
    first, then total / hours, halves away from zero.
    """
    measures = daily_measures(credit_rows(stored_box, stored_dest, log, aliases, rules))
    cal = calendar_fields("day")
    hours = small_side(effective_hours(schedule).select("weekday", "effective_hours"), rules)
    staff = small_side(active_workers(workers, rules), rules)
    total = sum((F.col(m) for m in MEASURES[1:]), F.col(MEASURES[0]))
    daily = (measures.join(staff, "username", "inner")
             .withColumns(cal)
             .withColumn("total_moves", total)
             .join(hours, "weekday", "left")
             .withColumn("moves_per_hour", moves_per_hour("total_moves", "effective_hours")))
    return daily.select(*[F.col(f.name).cast(f.dataType) for f in schemas.DAILY.fields])
