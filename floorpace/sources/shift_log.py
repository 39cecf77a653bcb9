"""The external hand-written shift log.

Only the six columns the engine uses are read. Lines without a day cannot be
credited to any day, so they are set aside in a quarantine output rather than
silently dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorpace import schemas
from floorpace.sources.tables import conform, read_table


def split_shift_log(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (lines with a day, quarantined lines without one), values untouched."""
    log = conform(log, schemas.SHIFT_LOG)
    return log.filter(F.col("day").isNotNull()), log.filter(F.col("day").isNull())


def read_shift_log(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the shift log table of a folder and split off lines without a day."""
    return split_shift_log(read_table(spark, folder, "shift_log"))
