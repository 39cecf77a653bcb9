"""Jobs over a folder of warehouse tables, one per report or table the engine produces.

Each job takes a session and the folder holding the tables and returns a
DataFrame. Reports are lazy. Jobs that build a stored table write it to the
shared folder first and return the written rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorpace import schemas
from floorpace.operators import approx, as_known, bonus, credits, daily, daily_sketches, maintenance, measures, pay_checks, quality, reports, workers
from floorpace.operators.ingest import store_by_day
from floorpace.operators.joins import derived_join
from floorpace.plans import refresh
from floorpace.plans.store import PartedTable, append_missing
from floorpace.plans.warehouse import Warehouse
from floorpace.shared import new_folder, stored
from floorpace.settings import DEFAULT_RULES, Rules
from floorpace.sources import exports, shift_log


def ingest_box_scans(spark: SparkSession, folder: str) -> DataFrame:
    """The stored box-move table built from every box-scan upload, written partitioned by day."""
    return stored(Warehouse(spark, folder).stored_by_day("box"), "box", ("day",), dealt=True)


def ingest_dest_scans(spark: SparkSession, folder: str) -> DataFrame:
    """The stored destination-move table built from every destination-scan upload, written partitioned by day."""
    return stored(Warehouse(spark, folder).stored_by_day("dest"), "dest", ("day",), dealt=True)


def read_shift_log(spark: SparkSession, folder: str) -> DataFrame:
    """Shift-log lines that carry a day (lines without one are quarantined)."""
    return split_shift_log(spark, folder)[0]


def split_shift_log(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The shift-log lines that carry a day, and the written quarantine of those that don't."""
    kept, quarantined = shift_log.split_shift_log(Warehouse(spark, folder).table("shift_log"))
    return kept, stored(quarantined, "log-quarantine")


def box_moves_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Countable stored box scans per upper-cased login and day."""
    return measures.moves_daily(Warehouse(spark, folder).stored_box)


def dest_moves_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Countable stored destination scans per upper-cased login and day."""
    return measures.moves_daily(Warehouse(spark, folder).stored_dest)


def countable_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored scan of either kind that counts toward productivity."""
    w = Warehouse(spark, folder)
    return measures.countable_moves(w.stored_keys("box"), w.stored_keys("dest"))


def outbound_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Pallet credits of OUT shift-log lines."""
    w = Warehouse(spark, folder)
    return credits.outbound_credits(w.shift_log, w.aliases, w.rules)


def pallets_out_daily(spark: SparkSession, folder: str) -> DataFrame:
    """OUT pallet credits per login and day."""
    w = Warehouse(spark, folder)
    return credits.pallets_out_daily(w.shift_log, w.aliases, w.rules)


def pallets_in_daily(spark: SparkSession, folder: str) -> DataFrame:
    """IN pallet credits per forklift driver and day."""
    w = Warehouse(spark, folder)
    return credits.pallets_in_daily(w.shift_log, w.aliases, w.rules)


def resolve_log_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each typed shift-log name with the login(s) it is credited to."""
    w = Warehouse(spark, folder)
    return credits.resolve_log_names(w.table("shift_log"), w.aliases, w.rules)


def worker_day_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Every login-day with any scan count or log credit."""
    w = Warehouse(spark, folder)
    return daily.worker_day_spine(w.stored_box, w.stored_dest, w.shift_log, w.aliases, w.rules)


def effective_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Effective hours of every schedule row."""
    return daily.effective_hours(Warehouse(spark, folder).schedule)


def daily_productivity(spark: SparkSession, folder: str) -> DataFrame:
    """Moves per effective hour for each active worker and day."""
    return Warehouse(spark, folder).daily()


def weekly_productivity(spark: SparkSession, folder: str) -> DataFrame:
    """Each worker's productivity per ISO week."""
    return reports.weekly_productivity(Warehouse(spark, folder).daily())


def productivity_trend_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Team-wide daily productivity series."""
    return reports.productivity_trend_daily(Warehouse(spark, folder).daily())


def productivity_trend_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Team-wide weekly productivity series."""
    return reports.productivity_trend_weekly(Warehouse(spark, folder).daily())


def worker_month_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly productivity per worker."""
    return reports.worker_month_summary(Warehouse(spark, folder).daily())


def role_productivity_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily productivity per role."""
    return reports.role_productivity_daily(Warehouse(spark, folder).daily())


def unscheduled_days(spark: SparkSession, folder: str) -> DataFrame:
    """Worker-days whose rate shows 0 because the schedule has no hours."""
    return reports.unscheduled_days(Warehouse(spark, folder).daily())


def log_lines_daily(spark: SparkSession, folder: str) -> DataFrame:
    """IN and OUT shift-log lines per day."""
    return reports.log_lines_daily(Warehouse(spark, folder).table("shift_log"))


def apply_note_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The written day-note table after all dashboard edits."""
    return stored(reports.apply_note_changes(Warehouse(spark, folder).table("note_edits")), "notes")


def dashboard_trend(spark: SparkSession, folder: str) -> DataFrame:
    """The daily trend with log-line counts and day notes."""
    w = Warehouse(spark, folder)
    return reports.dashboard_trend(reports.productivity_trend_daily(w.daily()),
                                   reports.log_lines_daily(w.table("shift_log")),
                                   reports.apply_note_changes(w.table("note_edits")), w.rules)


def bonus_period_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each worker's moves and days per bonus period."""
    return reports.bonus_period_totals(Warehouse(spark, folder).daily())


def period_credit_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Each worker's bonus-period total split by source."""
    return reports.period_credit_breakdown(Warehouse(spark, folder).daily())


def bonus_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Workers ranked by moves within each bonus period."""
    w = Warehouse(spark, folder)
    return reports.bonus_ranking(reports.bonus_period_totals(w.daily(), w.rules), w.workers, w.rules)


def distinct_scanners(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct upper-cased scanning login with its scan table."""
    w = Warehouse(spark, folder)
    return workers.distinct_scanners(w.box_uploads, w.dest_uploads, w.rules)


def register_pending(spark: SparkSession, folder: str) -> DataFrame:
    """Scanning logins absent from the worker master, registered as pending."""
    return registered_workers(spark, folder)[1]


def registered_workers(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The written worker master with new logins as pending workers, and those logins with their origin."""
    w = Warehouse(spark, folder)
    found = stored(workers.discover_logins(w.workers, w.box_uploads, w.dest_uploads, w.rules), "found")
    return stored(workers.with_pending(w.workers, found, w.rules), "workers"), found


def pending_workers(spark: SparkSession, folder: str) -> DataFrame:
    """Pending workers awaiting a decision, with their count."""
    w = Warehouse(spark, folder)
    return workers.pending_workers(w.workers, w.rules)


def recent_activity(spark: SparkSession, folder: str, today) -> DataFrame:
    """Each pending worker's stored scans by kind over the 30 days up to ``today``."""
    w = Warehouse(spark, folder)
    return workers.recent_activity(w.workers, w.stored_box, w.stored_dest, today, 30, w.rules)


def apply_worker_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """The worker master after accept and reject decisions."""
    return decided_workers(spark, folder)[0]


def decided_workers(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The written worker master after decisions, and the report of refused ones with their reasons."""
    w = Warehouse(spark, folder)
    after, refused = workers.apply_worker_decisions(w.workers, w.table("worker_changes"), w.rules)
    return stored(after, "workers"), stored(refused, "refused-decisions")


def apply_worker_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The worker master after batched insert, update and delete edits."""
    return edited_workers(spark, folder)[0]


def edited_workers(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The written worker master after edits, and the report of refused ones with their reasons."""
    w = Warehouse(spark, folder)
    after, refused = workers.apply_worker_changes(w.workers, w.table("worker_changes"), w.aliases, w.rules)
    return stored(after, "workers"), stored(refused, "refused-edits")


def seed_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """The written alias table with seeds from active workers' names added."""
    w = Warehouse(spark, folder)
    return stored(workers.seed_aliases(w.aliases, w.workers, w.rules), "aliases")


def alias_case_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Aliases that collide once upper-cased."""
    return workers.alias_case_conflicts(Warehouse(spark, folder).aliases)


def invalid_move_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Stored scans that are not real moves, by kind, day and reason."""
    w = Warehouse(spark, folder)
    return quality.invalid_move_reasons(w.stored_box, w.stored_dest, w.rules)


def out_of_shift_scans(spark: SparkSession, folder: str) -> DataFrame:
    """Valid stored scans after the shift, per login and day."""
    w = Warehouse(spark, folder)
    return quality.out_of_shift_scans(w.stored_box, w.stored_dest, w.rules)


def multi_product_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Dedup keys shared by rows of different products."""
    w = Warehouse(spark, folder)
    return quality.multi_product_labels(w.box_uploads, w.dest_uploads)


def late_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Uploads arriving more than seven days after the last day they cover."""
    w = Warehouse(spark, folder)
    return quality.late_uploads(w.box_uploads, w.dest_uploads)


UPLOAD = ["kind", "file_name", "loaded_at"]


def record_load_log(spark: SparkSession, folder: str, log: str | None = None) -> DataFrame:
    """The load log with a row for each scan upload; uploads that the table at ``log`` has are not added again.

    Without ``log`` a new table is begun in the shared folder.
    """
    w = Warehouse(spark, folder)
    rows = quality.load_log(w.box_uploads, w.dest_uploads, w.stored_keys("box"), w.stored_keys("dest"))
    return append_missing(rows, log or new_folder(spark, "load-log"), UPLOAD)


def upload_durations(spark: SparkSession, folder: str, log: str | None = None) -> DataFrame:
    """The log of each upload's processing time, uploader and rows, kept as the load log is."""
    w = Warehouse(spark, folder)
    rows = quality.upload_durations(w.box_uploads, w.dest_uploads, w.table("upload_events"))
    return append_missing(rows, log or new_folder(spark, "durations"), UPLOAD)


def unresolved_log_names(spark: SparkSession, folder: str) -> DataFrame:
    """Log credits that reach no active worker."""
    w = Warehouse(spark, folder)
    return quality.unresolved_log_names(w.table("shift_log"), w.aliases, w.workers, w.rules)


def audit_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking declared constraints or known traps."""
    w = Warehouse(spark, folder)
    return quality.audit_constraints(spark, w.workers, w.aliases, w.schedule, w.table("review_edits"),
                                     w.table("staff"), w.table("shift_log"), w.rules)


def approx_distinct_lpns_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct pallet labels per scan table and day."""
    w = Warehouse(spark, folder)
    return approx.approx_distinct_lpns_daily(w.box_uploads, w.dest_uploads)


def approx_rate_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly median and 90th percentile of moves per hour."""
    return approx.approx_rate_quantiles(Warehouse(spark, folder).daily())


def approx_top_scanners(spark: SparkSession, folder: str) -> DataFrame:
    """Logins with the largest shares of countable scans per kind."""
    w = Warehouse(spark, folder)
    return approx.top_scanners(w.stored_box, w.stored_dest)


def upsert_pools(spark: SparkSession, folder: str) -> DataFrame:
    """The written pools table, built from every pool edit."""
    w = Warehouse(spark, folder)
    empty = spark.createDataFrame([], schemas.POOLS)
    return stored(bonus.upsert_pools(empty, w.table("pool_edits"), w.rules), "pools")


def upsert_evaluations(spark: SparkSession, folder: str) -> DataFrame:
    """The evaluations table built from every review edit."""
    return reviewed_staff(spark, folder)[0]


def reviewed_staff(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The written evaluations table, and the quarantine of rejected edits with their reasons."""
    w = Warehouse(spark, folder)
    empty = spark.createDataFrame([], schemas.EVALUATIONS)
    after, rejected = bonus.upsert_evaluations(empty, w.table("review_edits"), w.table("staff"),
                                               w.table("pool_edits"), w.rules)
    return stored(after, "evaluations"), stored(rejected, "rejected-reviews")


def apply_staff_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The staff master after batched edits."""
    return edited_staff(spark, folder)[0]


def edited_staff(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The written staff master after edits, the evaluations without deleted staff, and the refused inserts."""
    w = Warehouse(spark, folder)
    after, deleted, refused = bonus.apply_staff_changes(w.table("staff"), w.table("staff_changes"))
    evaluations = bonus.cascade_evaluations(upsert_evaluations(spark, folder), deleted)
    return stored(after, "staff"), stored(evaluations, "evaluations"), stored(refused, "refused-staff")


def staff_bonus_sheet(spark: SparkSession, folder: str, year: int, month: int) -> DataFrame:
    """One bonus month's sheet for active staff."""
    w = Warehouse(spark, folder)
    evaluations = upsert_evaluations(spark, folder)
    pools = upsert_pools(spark, folder)
    return bonus.staff_bonus_sheet(w.table("staff"), evaluations, pools, year, month)


def purge_history(spark: SparkSession, folder: str, cutoff) -> DataFrame:
    """Stored scans of both kinds after a purge at ``cutoff`` has rewritten their tables without older days."""
    w = Warehouse(spark, folder)
    cols = ["file_name", "line_no", "loaded_at", "day"]
    box = stored(maintenance.purge_history(w.stored_by_day("box"), cutoff), "box", ("day",), dealt=True)
    dest = stored(maintenance.purge_history(w.stored_by_day("dest"), cutoff), "dest", ("day",), dealt=True)
    return box.select(F.lit("box").alias("kind"), *cols).unionByName(dest.select(F.lit("dest").alias("kind"), *cols))


def load_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """The stored snapshot after loading every scan upload in arrival order.

    The uploads are applied as one batch, which leaves the same state as one after
    the other: stored scans, snapshot, weekly table, pending logins and load log.
    """
    from floorpace.plans.cycle import LoadCycle

    w = Warehouse(spark, folder)
    cycle = LoadCycle(spark, new_folder(spark, "load-cycle"), w.rules)
    cycle.run(0, w.box_uploads, w.dest_uploads, w.shift_log, w.aliases, w.workers, w.schedule)
    return cycle.snapshot.read()


def suggest_pending_roles(spark: SparkSession, folder: str) -> DataFrame:
    """A suggested role for each pending worker with stored scans."""
    from floorpace.operators import roles

    w = Warehouse(spark, folder)
    return roles.suggest_pending_roles(w.stored_keys("box"), w.stored_keys("dest"), w.workers, w.rules)


def suggest_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Proposed aliases for typed shift-log names that reach no active worker."""
    from floorpace.operators import aliases

    w = Warehouse(spark, folder)
    return aliases.suggest_aliases(w.table("shift_log"), w.aliases, w.workers, rules=w.rules)


def bonus_payouts(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly bonus payouts of workers and staff."""
    w = Warehouse(spark, folder)
    totals = reports.bonus_period_totals(w.daily(), w.rules)
    return bonus.bonus_payouts(totals, w.workers, w.table("staff"), upsert_evaluations(spark, folder),
                               upsert_pools(spark, folder), w.rules)


def load_exports(spark: SparkSession, paths: dict[str, str], files: DataFrame, root: str,
                 rules: Rules = DEFAULT_RULES) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Load plain WMS exports into stored scan tables below ``root``, written by day.

    ``paths`` has a folder of CSV files for ``box`` and for ``dest``; ``files`` names kind, file
    name and upload time of each. Returns the stored box and destination
    scans, a load-log row for each file (also for one without a readable line),
    and the lines set aside, all written.
    """
    scans, bad, kept = {}, {}, {}
    for kind, path in paths.items():
        records = stored(exports.read_records(spark, path, kind), f"{kind}-records")
        read, bad[kind] = exports.scans_from_records(records, files, kind)
        scans[kind] = stored(read, f"{kind}-scans")
        table = refresh.daily_scans(spark, root, kind)
        table.replace(store_by_day(scans[kind], kind, rules), table.parts(), dealt=True)
        kept[kind] = table.read()
    log = quality.load_log(scans["box"], scans["dest"], kept["box"], kept["dest"])
    every = derived_join(files.select("kind", "file_name", "loaded_at"), log, ["kind", "file_name", "loaded_at"], "left")
    log = stored(every.fillna(0, ["row_count", "stored_rows"]), "load-log")
    return kept["box"], kept["dest"], log, stored(bad["box"].unionByName(bad["dest"]), "unreadable-lines")


def bonus_adjustments(spark: SparkSession, folder: str) -> DataFrame:
    """How late uploads change each worker's moves, rank and payout of a closed bonus period."""
    w = Warehouse(spark, folder)
    return as_known.bonus_adjustments(w.stored_keys("box"), w.stored_keys("dest"), w.shift_log, w.aliases, w.workers, w.schedule,
                                      upsert_pools(spark, folder), w.table("staff"), w.rules)


def weekly_snapshot_history(spark: SparkSession, folder: str) -> DataFrame:
    """The written history of weekly figures, a version of each touched week for each upload date."""
    history = refresh.load_history(spark, new_folder(spark, "weekly-history"))
    extend_weekly_history(spark, folder, history)
    return history.read()


def extend_weekly_history(spark: SparkSession, folder: str, history: PartedTable) -> None:
    """Add the upload dates that a stored history lacks; its rows stay as they are, so running it again adds nothing."""
    w = Warehouse(spark, folder)
    new = stored(as_known.weekly_history(w.stored_keys("box"), w.stored_keys("dest"), w.box_uploads, w.dest_uploads, w.shift_log,
                                         w.aliases, w.workers, w.schedule, history.read(), w.rules), "weekly-history-rows")
    if not new.isEmpty():
        history.replace(new, [])


def recalc_log_changes(spark: SparkSession, folder: str, snapshot: PartedTable, old_log: DataFrame, now) -> DataFrame:
    """Bring a stored snapshot up to date after the shift log was corrected; returns the written list of changed days.

    ``old_log`` is the log that the snapshot was computed with. Only days whose lines
    changed are computed, and only their months are written. A weekday that the
    schedule lists twice counts once, with its longest shift.
    """
    w = Warehouse(spark, folder)
    days = stored(maintenance.changed_log_days(old_log, w.table("shift_log")), "changed-days")
    if not days.isEmpty():
        refresh.recompute_days(snapshot, days, w.daily_on(days, daily.longest_shifts(w.schedule)), now)
    return days


def retention_run(spark: SparkSession, folder: str, scans: dict[str, PartedTable], snapshot: PartedTable, cutoff, end, now) -> DataFrame:
    """Purge stored scans before the cutoff, then refresh the snapshot from the cutoff to ``end``.

    ``scans`` has the stored tables ``box`` and ``dest``. Published rows of purged days stay
    as they are, since orphans are looked for only from the cutoff on. Returns a
    written report of the scans deleted from each table.
    """
    w = Warehouse(spark, folder)
    report = [(kind, refresh.purge_scans(table, cutoff)) for kind, table in sorted(scans.items())]
    kept = F.col("day") >= F.lit(cutoff)
    view = daily.daily_productivity(scans["box"].read().filter(kept), scans["dest"].read().filter(kept), w.shift_log.filter(kept),
                                    w.aliases, w.workers, daily.longest_shifts(w.schedule), w.rules)
    refresh.refresh_stored_snapshot(snapshot, view, cutoff, end, end, now, snapshot.next_commit(), "window")
    return stored(spark.createDataFrame(report, "kind string, deleted long"), "purged-scans")


def bonus_absences(spark: SparkSession, folder: str) -> DataFrame:
    """Each active worker's absences on work days per bonus period."""
    w = Warehouse(spark, folder)
    return reports.bonus_absences(w.daily(), w.workers, w.rules)


def log_scan_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Typed pallets of the shift log beside scanned labels per day and client."""
    w = Warehouse(spark, folder)
    return reports.log_scan_reconciliation(w.table("shift_log"), w.box_uploads, w.dest_uploads, w.rules)


def hourly_moves_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Valid moves by kind, weekday and hour of day."""
    w = Warehouse(spark, folder)
    return reports.hourly_moves_profile(w.stored_box, w.stored_dest)


def measured_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours that each active worker's scans of a day span, without pauses, beside the planned ones."""
    w = Warehouse(spark, folder)
    return pay_checks.measured_hours(w.stored_keys("box"), w.stored_keys("dest"), w.workers, w.schedule, w.rules)


def undone_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Moves that put a pallet back where the move before took it from."""
    w = Warehouse(spark, folder)
    return pay_checks.undone_moves(w.stored_keys("box"), w.stored_keys("dest"), w.rules)


def bonus_rule_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """Each worker's bonus rank under other readings of the counting rules."""
    w = Warehouse(spark, folder)
    return pay_checks.bonus_rule_scenarios(w.stored_keys("box"), w.stored_keys("dest"), w.shift_log, w.aliases, w.workers, w.schedule, w.rules)


def approx_range_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct labels and typical hourly rates per week and bonus period, read from a written table of daily summaries."""
    w = Warehouse(spark, folder)
    summaries = stored(daily_sketches.daily_summaries(w.box_uploads, w.dest_uploads, w.daily()), "daily-summaries")
    return daily_sketches.range_figures(summaries, w.rules)
