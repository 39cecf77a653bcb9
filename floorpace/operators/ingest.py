"""Storing WMS scan uploads: derived columns and first-row-wins dedup.

A scan repeats another when label, both locations, login and time are all
equal and none is NULL. Of each repeat group only the first row is kept,
ordered by upload time, file name and line. Rows with a NULL location never
repeat and are all kept, exactly as a unique index over nullable columns
behaves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorpace import schemas
from floorpace.functions import in_shift, valid_move, work_day
from floorpace.settings import DEFAULT_RULES, Rules

DEDUP_KEY = ["lpn", "from_loc", "to_loc", "username", "moved_at"]
DERIVED_COLS = ["in_shift", "is_valid", "day"]
ARRIVAL_ORDER = ["loaded_at", "file_name", "line_no"]
ROW_ID = ["file_name", "line_no", "loaded_at"]
#: Scans that one task takes; a day of more is dealt to several tasks.
SCANS_EACH = 500_000
#: Text columns, from those alike in neighbouring scans to those that differ most in length.
TEXTS = ["load_week", "file_name", "lpn", "to_loc", "from_loc", "username", "qa_mark", "owner", "product"]


def _raw_schema(kind: str):
    return schemas.BOX_SCANS if kind == "box" else schemas.DEST_SCANS


def stored_schema(kind: str):
    return schemas.STORED_BOX if kind == "box" else schemas.STORED_DEST


def with_derived(scans: DataFrame, rules: Rules = DEFAULT_RULES,
                 zone: str | None = None) -> DataFrame:
    """Add in_shift, is_valid and day to raw scans."""
    return scans.withColumns({
        "in_shift": in_shift("moved_at", rules, zone),
        "is_valid": valid_move("from_loc", "to_loc", rules),
        "day": work_day("moved_at", zone),
    })


def _keyed() -> F.Column:
    """True when no part of the dedup key is NULL."""
    cond = F.col(DEDUP_KEY[0]).isNotNull()
    for c in DEDUP_KEY[1:]:
        cond = cond & F.col(c).isNotNull()
    return cond


def scans_of_days(scans: DataFrame, zone: str | None = None) -> dict:
    """How many scans each day has; one entry for each calendar day."""
    return {r["day"]: r["count"] for r in scans.groupBy(work_day("moved_at", zone).alias("day")).count().collect()}


def tasks_of_days(days: dict, scans_each: int, least: int) -> dict:
    """Deal days out to tasks of at most ``scans_each`` scans: the numbers of the tasks that each day takes.

    Small days share a task, but not so many that fewer than ``least`` tasks would have work.
    """
    room = min(scans_each, -(-sum(days.values()) // least))
    tasks, following, held = {}, 0, scans_each
    for day, n in sorted(days.items(), key=lambda d: (d[0] is None, d[0])):
        taken = -(-n // scans_each)
        if taken > 1 or held + n > room:
            following, held = following + taken, 0
        tasks[day] = list(range(following - taken, following))
        held = scans_each if taken > 1 else held + n
    return tasks


def apart(spark: SparkSession, tasks: int) -> list[int]:
    """A label for each task; rows repartitioned by these labels don't meet those of another task.

    Should Spark place rows in another way some day, tasks would only be less even.
    """
    labels = spark.range(100 + 20 * tasks).select(F.col("id").cast("int").alias("label"))
    placed = {r["place"]: r["label"] for r in labels.select("label", F.pmod(F.hash("label"), F.lit(tasks)).alias("place")).collect()}
    return [placed.get(n, n) for n in range(tasks)]


def dealt_by_day(scans: DataFrame, days: dict, scans_each: int = SCANS_EACH) -> DataFrame:
    """Bring the scans of each ``day`` together in one ``_task``, or in several if there are many.

    Repeats of a scan are in the same task. Days dealt by their own hash would meet by chance, many in one task.
    """
    spark = scans.sparkSession
    dealt = tasks_of_days(days, scans_each, spark.sparkContext.defaultParallelism)
    number = 1 + max((tasks[-1] for tasks in dealt.values()), default=0)
    labels = apart(spark, number)
    known = spark.createDataFrame([(day, [labels[n] for n in tasks]) for day, tasks in dealt.items()], "_day date, _tasks array<int>")
    task = F.get("_tasks", F.pmod(F.xxhash64(*DEDUP_KEY), F.size("_tasks")).cast("int"))
    placed = scans.join(F.broadcast(known), F.col("day").eqNullSafe(F.col("_day")), "left").withColumn("_task", task)
    # With what is alike side by side, rows compress better on their way between tasks.
    texts = [c for c in TEXTS if c in scans.columns]
    return placed.select("_task", *[c for c in scans.columns if c not in texts], *texts).repartition(number, "_task")


def first_of_each_key(scans: DataFrame, kind: str, keep=None, within: tuple[str, ...] = (), rank: tuple[str, ...] = ()) -> DataFrame:
    """Keep the earliest-arriving row of every dedup key; NULL-key rows pass.

    The winner is chosen with a min over a struct led by the arrival order, a
    plain aggregate: Spark combines map-side before the shuffle, so a key
    repeated millions of times (a file uploaded many times) costs one row per
    task instead of one hot group. ``keep`` limits the other columns carried
    with the winner (default: all); the key and arrival columns always come.
    A row with a NULL in its key is told apart by its place in its upload, so one
    aggregate over one read serves both. ``within`` names columns that repeats have
    in common; scans that were brought together by them are not shuffled again.
    """
    every = [f.name for f in _raw_schema(kind).fields]
    rest = [c for c in every if c not in DEDUP_KEY and c not in ARRIVAL_ORDER
            and (keep is None or c in keep)]
    cols = [c for c in every if c in DEDUP_KEY or c in ARRIVAL_ORDER or c in rest]
    own_place = F.when(~_keyed(), F.struct(*ARRIVAL_ORDER)).alias("_place")
    # Rows are sorted by these columns in turn: a table that is written by day needs no other sort, and times differ most.
    winners = (
        scans.groupBy(*within, *reversed(DEDUP_KEY), own_place)
        .agg(F.min(F.struct(*rank, *ARRIVAL_ORDER, *rest)).alias("w"))
        .select(*within, *DEDUP_KEY, *[F.col(f"w.{c}").alias(c) for c in [*rank, *ARRIVAL_ORDER, *rest]])
    )
    return winners.select(*within, *rank, *cols)


def store_by_day(uploads: DataFrame, kind: str, rules: Rules = DEFAULT_RULES, zone: str | None = None,
                 scans_each: int = SCANS_EACH) -> DataFrame:
    """``store_scans`` for a table that is written by day: its scans move between tasks once.

    Repeats of a scan are of one day, so the tasks that find them also hold what
    belongs into a day's files: one file for each task of a day.
    """
    days = uploads.withColumn("day", work_day("moved_at", zone))
    winners = first_of_each_key(dealt_by_day(days, scans_of_days(uploads, zone), scans_each), kind, within=("day", "_task"))
    return _stored_columns(winners, kind, rules, zone)


def _stored_columns(scans: DataFrame, kind: str, rules: Rules, zone: str | None) -> DataFrame:
    """The stored table's columns of scans that have their ``day`` already."""
    derived = {"in_shift": in_shift("moved_at", rules, zone), "is_valid": valid_move("from_loc", "to_loc", rules)}
    return scans.withColumns(derived).select(*stored_schema(kind).names)


def store_scans(uploads: DataFrame, kind: str, rules: Rules = DEFAULT_RULES,
                zone: str | None = None, keep=None) -> DataFrame:
    """The stored scan table of one kind from every upload row.

    With ``keep=()`` only the key, arrival and derived columns are produced:
    the identity of every stored row at a fraction of the sorting work, for
    jobs that never look at products, owners or marks.
    """
    stored = first_of_each_key(uploads, kind, keep)
    return with_derived(stored, rules, zone).select(
        *[f.name for f in stored_schema(kind).fields if f.name in stored.columns or f.name in DERIVED_COLS])


def append_scans(stored: DataFrame, batch: DataFrame, kind: str, rules: Rules = DEFAULT_RULES,
                 zone: str | None = None) -> DataFrame:
    """Rows of a new batch that the stored table gains: idempotent append.

    Keys already stored are dropped (the stored row arrived first); among the
    rest the first row per key wins. NULL-key rows are always added, so loading
    the same file twice adds only those rows again. Returns just the new rows, each
    day's in one task or a few; the caller appends them.
    """
    batch = batch.select(*[f.name for f in _raw_schema(kind).fields]).withColumn("day", work_day("moved_at", zone))
    held = scans_of_days(batch, zone)
    # Equal keys share the day (it derives from moved_at), so only the stored days
    # that the batch touches are read: the filter prunes day partitions.
    known = stored.filter(F.col("day").isin([day for day in held if day is not None]))
    for row in known.groupBy("day").count().collect():
        held[row["day"]] += row["count"]
    # Stored keys rank first, so one aggregate finds the repeats of both, and nothing but
    # their keys moves. A key with a NULL equals none, so its rows all stay.
    keys = known.filter(_keyed()).select("day", *DEDUP_KEY, F.lit(False).alias("_new"))
    rows = batch.withColumn("_new", F.lit(True)).unionByName(keys, allowMissingColumns=True)
    winners = first_of_each_key(dealt_by_day(rows, held), kind, within=("day", "_task"), rank=("_new",))
    return _stored_columns(winners.filter("_new"), kind, rules, zone)


def write_stored_scans(stored: DataFrame, path: str, mode: str = "append") -> None:
    """Write stored scans partitioned by day, so range reads prune whole days."""
    stored.write.mode(mode).partitionBy("day").parquet(path)
