"""Materialised tables and their maintenance: snapshot, export detail, weekly.

Parquet has no MERGE or DELETE, so every refresh computes the next state of a
table as a DataFrame from its current state and the daily view; the caller
writes it as a new version (see ``floorpace.plans.store``). Both merges are
(username, day) equi-joins, shuffled on that key, with per-column policies:
the snapshot keeps the stored name and calendar fields, the detail table
replaces every column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorpace import schemas
from floorpace.operators.reports import weekly_productivity
from floorpace.functions import week_start

KEY = ["username", "day"]


def _conform(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def clamp_range(start, end, today) -> tuple[F.Column, F.Column]:
    """Inclusive range whose end is clamped to today; a NULL end means today."""
    return F.lit(start).cast("date"), F.least(F.lit(end).cast("date"), F.lit(today).cast("date"))


def orphan_rows(stored: DataFrame, current: DataFrame, window=None) -> DataFrame:
    """Stored worker-days the daily view no longer yields, each once, flagged if in the window."""
    orphans = stored.select(*KEY).distinct().join(current.select(*KEY), KEY, "left_anti")
    if window is None:
        flag = F.lit(False)
    else:
        flag = F.coalesce(F.col("day").between(F.lit(window[0]).cast("date"),
                                               F.lit(window[1]).cast("date")), F.lit(False))
    return orphans.select(*KEY, flag.alias("in_window"))


KEEP_STORED = ["name", "role", "weekday", "week", "month", "year"]


def merge_snapshot(old: DataFrame, fresh: DataFrame, view_keys: DataFrame | None = None,
                   survives: F.Column | None = None) -> DataFrame:
    """Next snapshot state from stored rows, fresh view rows and the view's keys.

    In one pass partitioned by (username, day):

    * every fresh row is kept; when its key is stored it takes the stored
      name, role and calendar fields, and brings the measures, total, hours,
      rate, factor and ``computed_at``;
    * a stored row whose key has no fresh row is kept if its key is still in
      the view (the fresh keys plus ``view_keys``, if given) or if
      ``survives`` holds for it; otherwise it is an orphan and goes.

    Each fresh row yields exactly one row even when the view repeats a key (a
    schedule listing a weekday twice), so refreshing a day again never
    multiplies it. A key holds a handful of rows, so the window sorts small
    groups; one exchange replaces the joins an upsert would need.
    """
    cols = [f.name for f in schemas.SNAPSHOT.fields]
    tag = F.col("_tag")
    flag = survives if survives is not None else F.lit(False)
    stored = old.withColumn("_survives", flag)
    parts = [stored.select(*[F.col(f.name).cast(f.dataType) for f in schemas.SNAPSHOT.fields],
                           F.coalesce(F.col("_survives"), F.lit(False)).alias("_survives"))
             .withColumn("_tag", F.lit(0)),
             _conform(fresh, schemas.SNAPSHOT).withColumn("_tag", F.lit(1)).withColumn("_survives", F.lit(True))]
    if view_keys is not None:
        blank = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.SNAPSHOT.fields if f.name not in KEY]
        parts.append(view_keys.select(*KEY, *blank).select(*cols).withColumn("_tag", F.lit(2))
                     .withColumn("_survives", F.lit(False)))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    by_key = Window.partitionBy(*KEY)
    has_fresh = F.max((tag == 1).cast("int")).over(by_key) == 1
    has_stored = F.max((tag == 0).cast("int")).over(by_key) == 1
    in_view = F.max((tag >= 1).cast("int")).over(by_key) == 1
    kept_stored = (tag == 0) & ~has_fresh & (in_view | F.col("_survives"))
    stored_value = {c: F.first(F.when(tag == 0, F.col(c)), ignorenulls=True).over(by_key) for c in KEEP_STORED}
    marked = rows.withColumns({"_keep": (tag == 1) | kept_stored, "_use_stored": (tag == 1) & has_stored,
                               **{f"_stored_{c}": v for c, v in stored_value.items()}})

    def pick(c: str) -> F.Column:
        if c in KEEP_STORED:
            return F.when(F.col("_use_stored"), F.col(f"_stored_{c}")).otherwise(F.col(c)).alias(c)
        return F.col(c)

    return _conform(marked.filter("_keep").select(*[pick(c) for c in cols]), schemas.SNAPSHOT)


def refresh_snapshot(snapshot: DataFrame, daily: DataFrame, start, end, today, now,
                     orphan_scope: str = "all") -> tuple[DataFrame, DataFrame]:
    """Next snapshot state and the rows it inserted or overwrote.

    Orphans (stored keys the view no longer yields) are deleted at any date
    with ``orphan_scope='all'``, or only inside the clamped range with
    ``'window'`` (use that when old scans are purged, so history survives).
    View rows between ``start`` and ``least(end, today)`` are then inserted or
    overwrite the stored measures, total, hours, rate and factor; the stored
    name, role and calendar fields are kept. ``computed_at`` is ``now`` for
    touched rows. Returns (next table, touched rows); the count of touched rows
    is what a refresh reports.
    """
    lo, hi = clamp_range(start, end, today)
    d = _conform(daily.withColumn("computed_at", F.lit(now).cast("timestamp_ntz")), schemas.SNAPSHOT)
    in_range = F.col("day").between(lo, hi)
    if orphan_scope == "all":
        survives = F.lit(False)
    elif orphan_scope == "window":
        survives = ~in_range
    else:
        raise ValueError("orphan_scope must be 'all' or 'window'")
    new = d.filter(in_range)
    return merge_snapshot(snapshot, new, d.select(*KEY), survives), new


def changed_log_days(old: DataFrame, new: DataFrame) -> DataFrame:
    """Days whose log lines differ between two versions of the shift log.

    Lines are compared as multisets over all columns: each version's lines are
    counted with opposite signs, so only lines that differ in number remain. NULLs
    are equal, and lines without a day are ignored.
    """
    signed = old.withColumn("_n", F.lit(-1)).unionByName(new.withColumn("_n", F.lit(1))).filter("day IS NOT NULL")
    return signed.groupBy(*old.columns).agg(F.sum("_n").alias("_n")).filter("_n <> 0").select("day").distinct()


def refresh_detail(detail: DataFrame, daily: DataFrame, start, end, now) -> tuple[DataFrame, DataFrame]:
    """Next export-detail state: view rows in [start, end] replace or join the table.

    No clamp to today and no delete; every non-key column of a touched row is
    replaced. Returns (next table, touched rows).
    """
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    new = _conform(daily.filter(F.col("day").between(lo, hi))
                   .withColumn("updated_at", F.lit(now).cast("timestamp_ntz")), schemas.DETAIL)
    kept = _conform(detail, schemas.DETAIL).join(new.select(*KEY), KEY, "left_anti")
    return _conform(kept.unionByName(new), schemas.DETAIL), new


def widen_to_weeks(start, end) -> tuple[F.Column, F.Column]:
    """A date range widened to whole ISO weeks (Monday to Sunday)."""
    lo = week_start(F.lit(start).cast("date"))
    hi = F.date_add(week_start(F.lit(end).cast("date")), 6)
    return lo, hi


def refresh_weekly(weekly: DataFrame, snapshot: DataFrame, start, end) -> DataFrame:
    """Stored weeks with the range's whole weeks recomputed from the snapshot.

    Weeks of the widened range are replaced by the snapshot's rows; a week in
    range without snapshot rows disappears.
    """
    lo, hi = widen_to_weeks(start, end)
    fresh = weekly_productivity(snapshot.filter(F.col("day").between(lo, hi)))
    kept = weekly.filter(~F.col("week_start").between(lo, hi))
    return _conform(kept, schemas.WEEKLY).unionByName(_conform(fresh, schemas.WEEKLY))


def purge_history(stored: DataFrame, cutoff) -> DataFrame:
    """Stored scans on or after the cutoff day (a partition filter on ``day``)."""
    return stored.filter(F.col("day") >= F.lit(cutoff).cast("date"))


def verify_load(snapshot: DataFrame, start, end) -> DataFrame:
    """Post-load summary of the snapshot over an inclusive range: one row."""
    s = snapshot.filter(F.col("day").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return s.agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("username").alias("workers"),
                 F.coalesce(F.sum("total_moves"), F.lit(0)).cast("long").alias("total_moves"),
                 F.min("day").alias("first_day"), F.max("day").alias("last_day"))


def detail_for_export(detail: DataFrame, user: str | None, start, end) -> DataFrame:
    """One worker's (case-insensitive) detail rows in an inclusive range, by day."""
    d = detail.filter(F.col("day").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    if user is not None:
        d = d.filter(F.upper("username") == F.upper(F.lit(user)))
    return d.orderBy("day", "username")


def write_export(rows: DataFrame, path: str) -> None:
    """Write an export as one CSV file with a header, sorted by day.

    An export is one worker's days over a range, a bounded download, so
    writing it from one task is intended.
    """
    rows.coalesce(1).sortWithinPartitions("day", "username").write.mode("overwrite") \
        .option("header", True).csv(path)
