"""WMS CSV uploads: read with a fixed schema, never inferring types.

A location such as ``007`` must stay text, and an empty field must stay
distinguishable from a missing one as far as CSV allows, so the schema is
always given and the reader keeps blanks verbatim.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from floorpace import schemas


def _schema(kind: str):
    if kind == "box":
        return schemas.BOX_SCANS
    if kind == "dest":
        return schemas.DEST_SCANS
    raise ValueError(f"unknown scan kind {kind!r}")


def read_scans_csv(spark: SparkSession, path: str, kind: str, sep: str = ",") -> DataFrame:
    """Read CSV uploads of one scan kind: header row, the stored column names.

    Every column keeps its declared type (text stays text). Values are not
    trimmed. Empty fields read as empty strings, while absent values (written
    as an unquoted empty field) read as NULL.
    """
    return (
        spark.read.schema(_schema(kind))
        .option("header", True)
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .option("nullValue", "\u0000null\u0000")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
        .option("enforceSchema", False)
        .csv(path)
    )


def write_scans_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write scans as CSV in the format ``read_scans_csv`` reads back exactly."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "\"\"")
        .option("nullValue", "\u0000null\u0000")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
        .csv(path)
    )
