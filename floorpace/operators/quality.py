"""Data-quality reports: what the scans, uploads, log and masters get wrong.

They explain numbers that productivity silently drops: out-of-shift moves,
scans that are not real moves, mixed pallets collapsed by the dedup, late
uploads, log names that reach nobody, and rows that break declared rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorpace.functions import work_day
from floorpace.operators.credits import inbound_credits, outbound_credits
from floorpace.operators.daily import active_workers
from floorpace.operators.ingest import DEDUP_KEY
from floorpace.operators.joins import derived_join, lookup_join
from floorpace.settings import DEFAULT_RULES, Rules


def _kinds(box: DataFrame, dest: DataFrame, cols) -> DataFrame:
    return (box.select(F.lit("box").alias("kind"), *cols)
            .unionByName(dest.select(F.lit("dest").alias("kind"), *cols)))


def invalid_move_reasons(stored_box: DataFrame, stored_dest: DataFrame,
                         rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Stored scans that are not real moves, counted by kind, day and first reason."""
    s = _kinds(stored_box, stored_dest, ["from_loc", "to_loc", "day", "is_valid"])
    reason = (F.when(F.col("from_loc").isNull() | F.col("to_loc").isNull(), F.lit("null_location"))
              .when(F.col("from_loc") == F.lit(rules.no_location), F.lit("from_zero"))
              .when(F.col("from_loc") == F.col("to_loc"), F.lit("same_location")))
    return (s.filter(~F.col("is_valid")).groupBy("kind", "day", reason.alias("reason"))
            .agg(F.count(F.lit(1)).alias("n")))


def out_of_shift_scans(stored_box: DataFrame, stored_dest: DataFrame,
                       rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Valid stored scans after the shift per login and day, which productivity ignores."""
    s = _kinds(stored_box, stored_dest, ["username", "moved_at", "day", "is_valid"])
    late = s.filter(F.col("is_valid") & (F.hour("moved_at") > F.lit(rules.last_shift_hour)))
    return late.groupBy(F.upper("username").alias("username"), "day").agg(
        F.count(F.when(F.col("kind") == "box", 1)).alias("box"),
        F.count(F.when(F.col("kind") == "dest", 1)).alias("dest"),
        F.min("moved_at").alias("first_at"), F.max("moved_at").alias("last_at"))


def multi_product_labels(box: DataFrame, dest: DataFrame) -> DataFrame:
    """Dedup-key groups holding two or more distinct products (mixed pallets).

    Counted in two plain aggregates, (key, product) then key, so no group of
    rows is ever gathered in one place.
    """
    s = _kinds(box, dest, DEDUP_KEY + ["product"]).filter(
        F.col("from_loc").isNotNull() & F.col("to_loc").isNotNull())
    keys = ["kind"] + DEDUP_KEY
    per_product = s.groupBy(*keys, "product").agg(F.count(F.lit(1)).alias("_n"))
    return (per_product.groupBy(*keys)
            .agg(F.count("product").alias("products"), F.sum("_n").cast("long").alias("rows"))
            .filter(F.col("products") >= 2))


def uploads(box: DataFrame, dest: DataFrame, zone: str | None = None) -> DataFrame:
    """One row per upload (kind, file, upload time): rows and the days it covers."""
    s = _kinds(box, dest, ["file_name", "loaded_at", "moved_at"])
    return s.groupBy("kind", "file_name", "loaded_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(work_day("moved_at", zone)).alias("first_day"),
        F.max(work_day("moved_at", zone)).alias("last_day"))


def late_uploads(box: DataFrame, dest: DataFrame, max_lag_days: int = 7) -> DataFrame:
    """Uploads that arrived more than ``max_lag_days`` after the last day they cover."""
    u = uploads(box, dest).withColumn(
        "lag_days", F.datediff(F.to_date("loaded_at"), F.col("last_day")).cast("int"))
    return (u.filter(F.col("lag_days") > max_lag_days)
            .select("kind", "file_name", "loaded_at", "first_day", "last_day", "lag_days", "rows"))


def load_log(box: DataFrame, dest: DataFrame, stored_box: DataFrame,
             stored_dest: DataFrame) -> DataFrame:
    """One load-log row per upload: rows read, rows the stored table kept, days covered."""
    kept = (_kinds(stored_box, stored_dest, ["file_name", "loaded_at"])
            .groupBy("kind", "file_name", "loaded_at").agg(F.count(F.lit(1)).alias("stored_rows")))
    u = uploads(box, dest)
    return (derived_join(u, kept, ["kind", "file_name", "loaded_at"], "left")
            .select("kind", "file_name", "loaded_at", F.col("rows").alias("row_count"),
                    F.coalesce("stored_rows", F.lit(0).cast("long")).alias("stored_rows"),
                    "first_day", "last_day"))


def upload_durations(box: DataFrame, dest: DataFrame, events: DataFrame) -> DataFrame:
    """One row per upload: who loaded it, its rows, and how long the attempt that finished took.

    The first finish counts, with the latest start up to it, so waiting between
    a failed attempt and the next is left out. Refused files have events but no
    rows; uploads without events have no times.
    """
    key = ["kind", "file_name", "loaded_at"]
    scans = _kinds(box, dest, key[1:]).groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
    # An upload has a start for each attempt, so the list stays short.
    starts = F.collect_list(F.when(F.col("step") == "start", F.struct("happened_at", "event_id", "uploaded_by")))
    u = (scans.unionByName(events.select(*key, "event_id", "step", "happened_at", "uploaded_by"), allowMissingColumns=True)
         .groupBy(*key).agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("row_count"), starts.alias("starts"),
                            F.min(F.when(F.col("step") == "finish", F.col("happened_at"))).alias("finished_at")))
    counts = F.array_max(F.filter("starts", lambda s: F.col("finished_at").isNull() | (s["happened_at"] <= F.col("finished_at"))))
    took = F.col("finished_at") - F.col("started_at")
    part = lambda name, ms: F.extract(F.lit(name), took) * F.lit(ms)
    ms = part("DAY", 86_400_000) + part("HOUR", 3_600_000) + part("MINUTE", 60_000) + F.floor(part("SECOND", 1000))
    return (u.withColumn("start", counts).withColumn("started_at", F.col("start.happened_at"))
            .select(*key, F.col("start.uploaded_by").alias("loaded_by"), "row_count",
                    F.size("starts").cast("long").alias("attempts"), "started_at", "finished_at",
                    ms.cast("long").alias("duration_ms")))


def unresolved_log_names(log: DataFrame, aliases: DataFrame, workers: DataFrame,
                         rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Log credits that reach no active worker and so vanish from productivity."""
    credits = (outbound_credits(log, aliases, rules).select("username", "day", "pallets")
               .unionByName(inbound_credits(log, aliases, rules)))
    active = active_workers(workers, rules).select("username").distinct()
    lost = lookup_join(credits, active, "username", "left_anti", rules)
    agg = lost.groupBy("username").agg(
        F.count(F.lit(1)).alias("credits"),
        F.sum(F.coalesce("pallets", F.lit(0).cast("long"))).cast("long").alias("pallets"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    known = workers.select(F.upper("username").alias("username")).distinct().withColumn("known", F.lit(True))
    return (lookup_join(agg, known, "username", "left", rules)
            .withColumn("known", F.coalesce("known", F.lit(False))))


def _finding(df: DataFrame, table: str, rule: str, key, n, severity: str = "error") -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                     key.cast("string").alias("row_key"), n.cast("long").alias("n"),
                     F.lit(severity).alias("severity"))


def audit_constraints(spark: SparkSession, workers: DataFrame, aliases: DataFrame,
                      schedule: DataFrame, review_edits: DataFrame, staff: DataFrame,
                      log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per broken rule: duplicates, bad enums, dangling references, traps.

    Each rule is a filter or a grouped count; the findings are one union.
    """
    cnt = F.count(F.lit(1)).alias("n")
    found = []
    found.append(_finding(
        workers.filter(~F.coalesce(F.col("status").isin(*rules.statuses), F.lit(False)))
        .groupBy("username").agg(cnt), "workers", "bad_status", F.col("username"), F.col("n")))
    found.append(_finding(
        workers.groupBy(F.upper("username").alias("k")).agg(cnt).filter("n > 1"),
        "workers", "duplicate_login", F.col("k"), F.col("n")))
    found.append(_finding(
        workers.filter(F.col("tax_id").isNotNull()).groupBy("tax_id").agg(cnt).filter("n > 1"),
        "workers", "duplicate_tax_id", F.col("tax_id"), F.col("n")))
    found.append(_finding(
        aliases.groupBy(F.upper("alias").alias("k")).agg(cnt).filter("n > 1"),
        "name_aliases", "alias_case_collision", F.col("k"), F.col("n")))
    logins = workers.select(F.col("username").alias("_u")).distinct()
    found.append(_finding(
        lookup_join(aliases, logins, F.col("username") == F.col("_u"), "left_anti", rules)
        .groupBy("alias").agg(cnt), "name_aliases", "dangling_alias", F.col("alias"), F.col("n")))
    per_day = schedule.groupBy("weekday").agg(cnt)
    found.append(_finding(per_day.filter("n > 1"), "work_schedule", "duplicate_weekday",
                          F.col("weekday"), F.col("n")))
    found.append(_finding(per_day.filter(~F.coalesce(F.col("weekday").between(1, 7), F.lit(False))),
                          "work_schedule", "bad_weekday", F.col("weekday"), F.col("n")))
    week = spark.range(1, 8).select(F.col("id").cast("int").alias("weekday"))
    found.append(_finding(week.join(per_day, "weekday", "left_anti"), "work_schedule",
                          "missing_weekday", F.col("weekday"), F.lit(0), "warning"))
    found.append(_finding(
        review_edits.filter(~F.coalesce(F.col("month").between(1, 12), F.lit(False))),
        "review_edits", "bad_month", F.col("edit_id"), F.lit(1)))
    ids = staff.select(F.col("staff_id").alias("_sid")).distinct()
    found.append(_finding(
        lookup_join(review_edits, ids, F.col("staff_id") == F.col("_sid"), "left_anti", rules),
        "review_edits", "unknown_staff", F.col("edit_id"), F.lit(1)))
    found.append(_finding(
        log.filter(F.col("day").isNull()).agg(cnt).filter("n > 0"),
        "shift_log", "null_day", F.lit("*"), F.col("n")))
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out
