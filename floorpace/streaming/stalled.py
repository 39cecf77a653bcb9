"""A live watch on uploads: starts that are not followed by a finish in time.

The watermark follows the events' own time. A start is judged when the watermark
has passed the end of its span, since all events of the span have arrived by then;
until that moment Spark keeps the upload's events as state, and forgets them
afterwards. Any event moves time on, also one of another upload, so a page that
sends a sign of life now and then gets quiet failures reported as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from floorpace import schemas
from floorpace.functions import microseconds

SPAN_MINUTES = 15
UPLOAD = ["kind", "file_name", "loaded_at"]
_EVENT = ["event_id", "step", "lines_sent", "us", "uploaded_by"]

STALLED = T.StructType([
    schemas.UPLOAD_EVENTS["event_id"], *[schemas.UPLOAD_EVENTS[c] for c in UPLOAD], T.StructField("started_at", T.TimestampNTZType()),
    schemas.UPLOAD_EVENTS["uploaded_by"], T.StructField("failed", T.BooleanType()), T.StructField("lines_sent", T.LongType())])
_STATE = T.StructType([T.StructField("events", T.ArrayType(T.StructType(
    [T.StructField("event_id", T.LongType()), T.StructField("step", T.StringType()), T.StructField("lines_sent", T.LongType()),
     T.StructField("us", T.LongType()), T.StructField("uploaded_by", T.StringType())])))])


def judge(events: list[tuple], now: int, span: int) -> tuple[list[tuple], list[tuple]]:
    """The stalled starts whose span has ended at ``now``, and the events that are still needed.

    An event is (event_id, step, lines_sent, microseconds, uploaded_by). A stalled start comes
    with whether it failed and the lines sent in its span.
    """
    stalled, waiting = [], []
    for start in events:
        if start[1] != "start":
            continue
        if start[3] + span > now:
            waiting.append(start[3])
            continue
        within = [e for e in events if start[3] <= e[3] <= start[3] + span]
        if not any(e[1] == "finish" for e in within):
            lines = sum(e[2] or 0 for e in within if e[1] == "chunk")
            stalled.append((start, any(e[1] == "error" for e in within), lines))
    # Events after ``now`` may precede a start that has yet to arrive.
    oldest = min([*waiting, now + 1])
    return stalled, [e for e in events if e[3] >= oldest]


def stalled_uploads(events: DataFrame, span_minutes: int = SPAN_MINUTES, delay: str = "1 minute") -> DataFrame:
    """Each start without a finish within its span, from a stream of upload events that are late by up to ``delay``."""
    span = span_minutes * 60_000_000

    def watch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = [tuple(e) for e in state.get[0]] if state.exists else []
        if not state.hasTimedOut:
            for pdf in batches:
                known += [(None if i is None else int(i), step, None if pd.isna(n) else int(n), int(at), None if pd.isna(by) else by)
                          for i, step, n, at, by in zip(*(pdf[c] for c in _EVENT), strict=True)]
        now = state.getCurrentWatermarkMs() * 1000
        stalled, left = judge(known, now, span)
        if left:
            state.update((left,))
            ends = [e[3] + span if e[1] == "start" else e[3] + 1 for e in left]
            state.setTimeoutTimestamp(max(-(-min(e for e in ends if e > now) // 1000), now // 1000 + 1))
        else:
            state.remove()
        rows = [(s[0], *key, pd.Timestamp(s[3], unit="us"), s[4], failed, lines) for s, failed, lines in stalled]
        if rows:
            yield pd.DataFrame(rows, columns=STALLED.names)

    # Watermarks need a time with a zone; the wall-clock time is read as UTC, whatever the session's zone.
    us = microseconds(F.col("happened_at") - F.lit("1970-01-01").cast("timestamp_ntz"))
    steps = (events.withColumn("us", us).withColumn("clock", F.timestamp_micros("us")).withWatermark("clock", delay)
             # As text, ids stay exact beside NULL ones.
             .withColumn("event_id", F.col("event_id").cast("string")).select(*UPLOAD, *_EVENT, "clock"))
    return steps.groupBy(*UPLOAD).applyInPandasWithState(watch, STALLED, _STATE, "append", GroupStateTimeout.EventTimeTimeout)


def watch_uploads(spark: SparkSession, inbox: str, output: str, checkpoint: str, files_per_batch: int | None = 1) -> DataFrame:
    """Judge all events that have arrived in the inbox, oldest files first, and return every report so far.

    Reports are written with the stream's progress, so none is repeated after a restart.
    """
    reader = spark.readStream.schema(schemas.UPLOAD_EVENTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (stalled_uploads(reader.parquet(inbox)).writeStream.format("parquet").option("path", output)
             .option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(STALLED).parquet(output)
