"""Lazy access to the tables of one warehouse folder and the tables derived from them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorpace.operators.daily import daily_productivity
from floorpace.operators.joins import lookup_join
from floorpace.operators.ingest import store_by_day, store_scans, stored_schema, write_stored_scans
from floorpace.settings import DEFAULT_RULES, Rules
from floorpace.sources.shift_log import split_shift_log
from floorpace.sources.tables import read_table


class Warehouse:
    """The tables of a folder (``<name>.parquet`` each), read with fixed schemas.

    Stored scan tables are derived from the uploads unless ``stored_root``
    names a folder where ``write_stored`` materialised them (``box/`` and
    ``dest/``, partitioned by day); then they are read from there, and day
    filters prune partitions. Nothing is computed until an action runs.
    """

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES,
                 stored_root: str | None = None):
        self.spark, self.folder, self.rules = spark, folder, rules
        self.stored_root = stored_root.rstrip("/") if stored_root else None
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.folder, name)
        return self._tables[name]

    @property
    def box_uploads(self) -> DataFrame:
        return self.table("box_scans")

    @property
    def dest_uploads(self) -> DataFrame:
        return self.table("dest_scans")

    def _stored(self, kind: str, keep=None) -> DataFrame:
        if self.stored_root is None:
            uploads = self.box_uploads if kind == "box" else self.dest_uploads
            return store_scans(uploads, kind, self.rules, keep=keep)
        schema = stored_schema(kind)
        df = self.spark.read.schema(schema).parquet(f"{self.stored_root}/{kind}")
        return df.select(*[f.name for f in schema.fields])

    def stored_keys(self, kind: str) -> DataFrame:
        """Stored scans of a kind with key, arrival and derived columns only."""
        return self._stored(kind, keep=())

    @cached_property
    def stored_box(self) -> DataFrame:
        return self._stored("box")

    @cached_property
    def stored_dest(self) -> DataFrame:
        return self._stored("dest")

    def stored_by_day(self, kind: str) -> DataFrame:
        """The stored scans of a kind for a table that is written by day: each day's are in one task or a few."""
        if self.stored_root is not None:
            return self._stored(kind).hint("rebalance", "day")
        return store_by_day(self.box_uploads if kind == "box" else self.dest_uploads, kind, self.rules)

    def write_stored(self, root: str) -> None:
        """Materialise both stored scan tables under ``root``, partitioned by day."""
        for kind in ("box", "dest"):
            write_stored_scans(self.stored_by_day(kind), f"{root.rstrip('/')}/{kind}", mode="overwrite")

    @cached_property
    def _log_split(self):
        return split_shift_log(self.table("shift_log"))

    @property
    def shift_log(self) -> DataFrame:
        return self._log_split[0]

    @property
    def aliases(self) -> DataFrame:
        return self.table("name_aliases")

    @property
    def workers(self) -> DataFrame:
        return self.table("workers")

    @property
    def schedule(self) -> DataFrame:
        return self.table("work_schedule")

    def daily_on(self, days: DataFrame, schedule: DataFrame | None = None) -> DataFrame:
        """The daily view of some days only: no other day's scans or log lines are read further than their date.

        ``days`` has each day once and is a written table. Repeats of a scan have the
        same time, so leaving out days first doesn't change which scan is stored.
        """
        span = days.agg(F.min("day").alias("first"), F.date_add(F.max("day"), 1).alias("end")).first()
        only = lambda df: lookup_join(df, days, "day", "left_semi", self.rules)

        def scans(kind: str) -> DataFrame:
            if self.stored_root is not None:
                return only(self._stored(kind))
            uploads = self.box_uploads if kind == "box" else self.dest_uploads
            within = (F.col("moved_at") >= F.lit(span["first"]).cast("timestamp_ntz")) & (F.col("moved_at") < F.lit(span["end"]).cast("timestamp_ntz"))
            return store_scans(only(uploads.filter(within).withColumn("day", F.to_date("moved_at"))), kind, self.rules, keep=())

        return daily_productivity(scans("box"), scans("dest"), only(self.shift_log), self.aliases, self.workers,
                                  self.schedule if schedule is None else schedule, self.rules)

    def daily(self, workers: DataFrame | None = None, box: DataFrame | None = None,
              dest: DataFrame | None = None) -> DataFrame:
        """The daily productivity view, optionally over other workers or scans."""
        return daily_productivity(
            self.stored_box if box is None else box,
            self.stored_dest if dest is None else dest,
            self.shift_log, self.aliases,
            self.workers if workers is None else workers,
            self.schedule, self.rules)
