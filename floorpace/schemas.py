"""Fixed schemas of every table the engine reads or writes.

Inputs are always read with these schemas: types are never inferred, so a
location such as ``007`` stays text and a timestamp stays wall-clock.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, B = T.StringType(), T.IntegerType(), T.LongType(), T.BooleanType()
D, TS = T.DateType(), T.TimestampNTZType()


def dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_SCAN_HEAD = [("lpn", S), ("product", S), ("owner", S), ("to_loc", S), ("from_loc", S),
              ("moved_at", TS), ("username", S)]
_SCAN_TAIL = [("load_week", S), ("file_name", S), ("line_no", I), ("loaded_at", TS)]

# Raw uploads as exported by the WMS, one row per CSV line.
BOX_SCANS = _schema(*_SCAN_HEAD, ("qa_mark", S), *_SCAN_TAIL)
DEST_SCANS = _schema(*_SCAN_HEAD, *_SCAN_TAIL)

# Columns derived at ingest and stored with every scan.
DERIVED = [("in_shift", B), ("is_valid", B), ("day", D)]
STORED_BOX = _schema(*[(f.name, f.dataType) for f in BOX_SCANS.fields], *DERIVED)
STORED_DEST = _schema(*[(f.name, f.dataType) for f in DEST_SCANS.fields], *DERIVED)

SHIFT_LOG = _schema(("day", D), ("flow", S), ("client", S), ("pallets", I),
                    ("received_by", S), ("dispatched_by", S))

WORKERS = _schema(("username", S), ("tax_id", S), ("name", S), ("role", S), ("equipment", S),
                  ("factor", dec(3, 2)), ("legacy_active", B), ("status", S))
ALIASES = _schema(("alias", S), ("username", S))
SCHEDULE = _schema(("weekday", I), ("day_name", S), ("shift_hours", dec(4, 2)),
                   ("efficiency", dec(4, 2)))
STAFF = _schema(("staff_id", L), ("tax_id", S), ("name", S), ("business_unit", S),
                ("cost_center", S), ("role", S), ("share", dec(7, 6)), ("active", B))
REVIEW_EDITS = _schema(("edit_id", L), ("staff_id", L), ("year", I), ("month", I),
                       ("attainment", dec(3, 2)), ("discount", dec(12, 2)), ("gift_eligible", B),
                       ("gift_amount", dec(12, 2)), ("edited_at", TS), ("edited_by", S))
POOL_EDITS = _schema(("edit_id", L), ("year", I), ("month", I), ("billed_pallets", I),
                     ("edited_at", TS))
NOTE_EDITS = _schema(("edit_id", L), ("day", D), ("note", S), ("author", S), ("edited_at", TS))
WORKER_CHANGES = _schema(("change_id", L), ("username", S), ("action", S), ("name", S),
                         ("role", S), ("equipment", S), ("factor", dec(3, 2)), ("changed_at", TS))
STAFF_CHANGES = _schema(("change_id", L), ("staff_id", L), ("action", S), ("name", S),
                        ("business_unit", S), ("cost_center", S), ("role", S),
                        ("share", dec(7, 6)), ("active", B), ("changed_at", TS))
UPLOAD_EVENTS = _schema(("event_id", L), ("kind", S), ("file_name", S), ("loaded_at", TS), ("step", S),
                        ("lines_sent", I), ("happened_at", TS), ("uploaded_by", S))

TABLES = {
    "box_scans": BOX_SCANS,
    "dest_scans": DEST_SCANS,
    "shift_log": SHIFT_LOG,
    "workers": WORKERS,
    "name_aliases": ALIASES,
    "work_schedule": SCHEDULE,
    "staff": STAFF,
    "review_edits": REVIEW_EDITS,
    "pool_edits": POOL_EDITS,
    "note_edits": NOTE_EDITS,
    "worker_changes": WORKER_CHANGES,
    "staff_changes": STAFF_CHANGES,
    "upload_events": UPLOAD_EVENTS,
}

# Outputs.
DAILY = _schema(("username", S), ("name", S), ("role", S), ("equipment", S), ("factor", dec(3, 2)),
                ("day", D), ("weekday", I), ("week", I), ("month", I), ("year", I),
                ("box_moves", L), ("dest_moves", L), ("pallets_out", L), ("pallets_in", L),
                ("total_moves", L), ("effective_hours", dec(5, 2)), ("moves_per_hour", dec(8, 2)))
SNAPSHOT = _schema(("username", S), ("name", S), ("role", S), ("day", D), ("weekday", I),
                   ("week", I), ("month", I), ("year", I), ("box_moves", I), ("dest_moves", I),
                   ("pallets_out", I), ("pallets_in", I), ("total_moves", I),
                   ("effective_hours", dec(5, 2)), ("moves_per_hour", dec(8, 2)),
                   ("factor", dec(3, 2)), ("computed_at", TS))
DETAIL = _schema(("username", S), ("name", S), ("role", S), ("day", D), ("week", I), ("month", I),
                 ("year", I), ("box_moves", I), ("dest_moves", I), ("pallets_out", dec(10, 2)),
                 ("pallets_in", dec(10, 2)), ("total_moves", dec(10, 2)),
                 ("effective_hours", dec(5, 2)), ("moves_per_hour", dec(8, 2)), ("updated_at", TS))
WEEKLY = _schema(("username", S), ("week_start", D), ("days", L), ("box_moves", L),
                 ("dest_moves", L), ("pallets_out", L), ("pallets_in", L), ("total_moves", L),
                 ("effective_hours", dec(15, 2)), ("moves_per_hour", dec(8, 2)))
WEEKLY_HISTORY = _schema(("refreshed_on", D), *[(f.name, f.dataType) for f in WEEKLY.fields], ("previous_moves", L), ("change", L))
LOAD_LOG = _schema(("kind", S), ("file_name", S), ("loaded_at", TS), ("row_count", L),
                   ("stored_rows", L), ("first_day", D), ("last_day", D))
NOTES = _schema(("day", D), ("note", S), ("author", S), ("updated_at", TS))
POOLS = _schema(("year", I), ("month", I), ("billed_pallets", I), ("pallet_rate", dec(6, 0)),
                ("pool", dec(12, 0)), ("updated_at", TS))
EVALUATIONS = _schema(("staff_id", L), ("year", I), ("month", I), ("attainment", dec(3, 2)),
                      ("discount", dec(12, 2)), ("gift_eligible", B), ("pool_applied", dec(12, 2)),
                      ("gift_applied", dec(12, 2)), ("updated_at", TS))
