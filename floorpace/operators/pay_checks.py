"""Checks before bonuses are paid: time really worked, moves that were undone, and other readings of the rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from floorpace.functions import bonus_period_start, calendar_fields, microseconds, weighted_pallets
from floorpace.operators.credits import inbound_credits, outbound_credits, resolve_names
from floorpace.operators.daily import active_workers, effective_hours, longest_shifts
from floorpace.operators.joins import derived_join, lookup_join, small_side
from floorpace.operators.measures import countable_moves
from floorpace.operators.reports import with_rank
from floorpace.settings import DEFAULT_RULES, Rules

#: Scans further apart than this have a pause between them.
PAUSE_MINUTES = 60


def hours(span: Column) -> Column:
    """A time span in hours, rounded once to 2 places, halves away from zero."""
    hundredth = 36_000_000
    rounded = microseconds(span) + hundredth // 2
    return ((rounded - rounded % hundredth) / (100 * hundredth)).cast("decimal(5,2)")


def measured_hours(box: DataFrame, dest: DataFrame, workers: DataFrame, schedule: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The time between each active worker's scans of a day, without pauses, beside the planned hours.

    All stored scans inside the shift show work, also those that are no real moves.
    Scans are first gathered by half hours: a pause is longer than that, so it can
    only lie between two of them, and a login has at most 48 a day to put in order.
    """
    seen = box.select("username", "day", "moved_at", "in_shift").unionByName(dest.select("username", "day", "moved_at", "in_shift"))
    halves = seen.filter("in_shift").groupBy(F.upper("username").alias("username"), "day", F.hour("moved_at").alias("hour"),
                                             (F.minute("moved_at") >= 30).alias("late")).agg(
        F.count("*").alias("scans"), F.min("moved_at").alias("first_at"), F.max("moved_at").alias("last_at"))
    active = active_workers(workers, rules).select("username").distinct()
    halves = lookup_join(halves, active, "username", "left_semi", rules)
    gap = F.col("first_at") - F.lag("last_at").over(W.partitionBy("username", "day").orderBy("first_at"))
    none = F.expr("INTERVAL '0' SECOND")
    days = (halves.withColumn("pause", F.when(gap > F.expr(f"INTERVAL '{PAUSE_MINUTES}' MINUTE"), gap))
            .groupBy("username", "day").agg(
                F.sum("scans").alias("scans"), F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"),
                F.count("pause").alias("pauses"), F.coalesce(F.sum("pause"), none).alias("paused")))
    planned = effective_hours(longest_shifts(schedule)).select("weekday", F.col("effective_hours").alias("planned_hours"))
    return (days.withColumn("weekday", calendar_fields("day")["weekday"]).join(small_side(planned, rules), "weekday", "left")
            .select("username", "day", "scans", "first_at", "last_at", "pauses", hours(F.col("paused")).alias("pause_hours"),
                    hours(F.col("last_at") - F.col("first_at") - F.col("paused")).alias("worked_hours"), "planned_hours"))


def undone_moves(box: DataFrame, dest: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Countable moves that bring a label back to where its previous move of the bonus period took it from."""
    moves = countable_moves(box, dest).withColumn("period_start", bonus_period_start("day", rules))
    # Periods follow each other, so the previous move of the period is the label's previous move.
    label = W.partitionBy("kind", "lpn", "period_start").orderBy("moved_at", "loaded_at", "file_name", "line_no")
    before = F.lag(F.struct("from_loc", "username", "moved_at")).over(label)
    return (moves.withColumn("taken", before).filter(F.col("to_loc") == F.col("taken.from_loc"))
            .select("kind", "file_name", "line_no", "loaded_at", "lpn", F.col("to_loc").alias("location"), "period_start",
                    F.col("taken.username").alias("taken_by"), F.col("taken.moved_at").alias("taken_at"),
                    F.col("username").alias("returned_by"), F.col("moved_at").alias("returned_at")))


def bonus_rule_scenarios(box: DataFrame, dest: DataFrame, log: DataFrame, aliases: DataFrame, workers: DataFrame, schedule: DataFrame,
                         rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each worker's moves and rank in a bonus period if one counting rule were read differently.

    ``as_is`` changes nothing; ``easy_in`` doubles inbound pallets of the special client
    as well; ``late_scans`` counts valid scans at any hour; ``factor`` weighs a day's
    moves by the worker's factor. One pass over scans and log lines serves all four.
    """
    none, zero = F.lit(None).cast("long"), F.lit(0).cast("long")

    def credits(df: DataFrame, always: Column, extra: Column = zero, late: Column = none) -> DataFrame:
        return df.select("username", "day", always.alias("moves"), extra.alias("extra"), late.alias("late"))

    one = F.lit(1).cast("long")
    scans = box.select("username", "day", "in_shift", "is_valid").unionByName(dest.select("username", "day", "in_shift", "is_valid"))
    scans = scans.filter("is_valid").withColumn("username", F.upper("username"))
    pallets = F.coalesce("pallets", zero)
    # Inbound lines once more with the special client's weight; what that adds is the difference.
    lines = log.filter((F.upper("flow") == rules.flow_in) & F.col("dispatched_by").isNotNull()).select(
        "day", F.col("dispatched_by").alias("name"), (weighted_pallets("client", "pallets", rules) - F.col("pallets")).alias("more"))
    more = resolve_names(lines, "name", aliases, rules)
    every = (credits(scans, F.when(F.col("in_shift"), one), late=F.when(~F.col("in_shift"), one))
             .unionByName(credits(outbound_credits(log, aliases, rules), pallets))
             .unionByName(credits(inbound_credits(log, aliases, rules), pallets))
             .unionByName(credits(more, zero, F.coalesce("more", zero))))
    days = every.groupBy("username", "day").agg(F.sum("moves").alias("moves"), F.sum("extra").alias("extra"), F.sum("late").alias("late"))
    hours_of = small_side(effective_hours(schedule).select("weekday"), rules)
    staff = small_side(active_workers(workers, rules).select("username", "factor"), rules)
    rows = days.join(staff, "username").withColumn("weekday", calendar_fields("day")["weekday"]).join(hours_of, "weekday", "left")
    # ``moves`` is NULL on days that only late scans give.
    figures = {"as_is": F.col("moves"), "easy_in": F.col("moves") + F.col("extra"),
               "late_scans": F.coalesce("moves", zero) + F.coalesce("late", zero),
               "factor": F.col("moves") * F.coalesce("factor", F.lit(1).cast("decimal(3,2)"))}
    each = F.explode(F.array(*[F.struct(F.lit(s).alias("scenario"), m.cast("decimal(20,2)").alias("moves")) for s, m in figures.items()]))
    totals = (rows.select("username", bonus_period_start("day", rules).alias("period_start"), each.alias("s"))
              .filter("s.moves IS NOT NULL").groupBy(F.col("s.scenario").alias("scenario"), "period_start", "username")
              .agg(F.sum("s.moves").cast("decimal(20,2)").alias("total_moves")))
    ranked = with_rank(totals, "total_moves", "rank", ("scenario", "period_start"))
    own = ranked.groupBy("period_start", "username").agg(F.max(F.when(F.col("scenario") == "as_is", F.col("rank"))).alias("now"))
    return derived_join(ranked, own, ["period_start", "username"]).select(
        "scenario", "period_start", "username", "total_moves", "rank", (F.col("now") - F.col("rank")).alias("rank_gain"))
