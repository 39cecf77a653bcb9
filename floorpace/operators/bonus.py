"""The monthly bonus: pools by billed pallets, staff evaluations and payouts.

Pools and evaluations are upserted from edit logs (the latest edit wins);
an evaluation freezes the pool in force when it was entered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floorpace import schemas
from floorpace.functions import pool_rate
from floorpace.operators.joins import derived_join, lookup_join
from floorpace.settings import DEFAULT_RULES, Rules

MONEY = T.DecimalType(12, 2)


def _latest(df: DataFrame, keys, order, cols, name: str = "e") -> DataFrame:
    """The latest row per key by ``order`` (a max over a struct led by the order)."""
    return df.groupBy(*keys).agg(F.max(F.struct(*order, *cols)).alias(name))


def _conform(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def pools_from_edits(pool_edits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One pool row per edited (year, month): latest billed pallets, tier rate, pool."""
    latest = _latest(pool_edits, ["year", "month"], ["edited_at", "edit_id"], ["billed_pallets"])
    billed = F.col("e.billed_pallets")
    rate = pool_rate(billed, rules)
    return _conform(latest.select(
        "year", "month", billed.alias("billed_pallets"), rate.alias("pallet_rate"),
        (billed.cast("decimal(12,0)") * rate).cast("decimal(12,0)").alias("pool"),
        F.col("e.edited_at").alias("updated_at")), schemas.POOLS)


def upsert_pools(pools: DataFrame, pool_edits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The pools table after a batch of edits: edited months replaced, others kept."""
    fresh = pools_from_edits(pool_edits, rules)
    kept = _conform(pools, schemas.POOLS).join(fresh.select("year", "month"), ["year", "month"], "left_anti")
    return kept.unionByName(fresh)


def split_review_edits(edits: DataFrame, staff: DataFrame,
                       rules: Rules = DEFAULT_RULES) -> tuple[DataFrame, DataFrame]:
    """(accepted edits, rejected edits with a reason): bad month or unknown staff."""
    ids = staff.select(F.col("staff_id").alias("_sid"), F.lit(True).alias("_known")).distinct()
    e = lookup_join(edits, ids, F.col("staff_id") == F.col("_sid"), "left", rules)
    reason = (F.when(~F.coalesce(F.col("month").between(1, 12), F.lit(False)), F.lit("bad_month"))
              .when(F.col("_known").isNull(), F.lit("unknown_staff")))
    e = e.withColumn("reason", reason).drop("_sid", "_known")
    return (e.filter(F.col("reason").isNull()).drop("reason"), e.filter(F.col("reason").isNotNull()))


def evaluations_from_edits(edits: DataFrame, staff: DataFrame, pool_edits: DataFrame,
                           rules: Rules = DEFAULT_RULES) -> tuple[DataFrame, DataFrame]:
    """Evaluation rows from edits, with the pool in force at the winning edit's time.

    Per (staff, year, month) the latest accepted edit wins; NULL fields take
    their defaults. The frozen pool is found as of the edit time: pool edits
    of the same month made no later than it, the latest one winning. Pool edits
    are a small per-month log, so that as-of lookup is an equi-join on (year,
    month) with a time condition. Returns (rows, rejected edits).
    """
    ok, rejected = split_review_edits(edits, staff, rules)
    win = _latest(ok, ["staff_id", "year", "month"], ["edited_at", "edit_id"],
                  ["attainment", "discount", "gift_eligible", "gift_amount"], "w")
    pe = pool_edits.select(F.col("year").alias("_y"), F.col("month").alias("_m"),
                           F.col("edited_at").alias("_t"), F.col("edit_id").alias("_id"), "billed_pallets")
    cond = ((F.col("year") == F.col("_y")) & (F.col("month") == F.col("_m"))
            & (F.col("_t") <= F.col("w.edited_at")))
    asof = (lookup_join(win, pe, cond, "left", rules)
            .groupBy("staff_id", "year", "month", "w")
            .agg(F.max(F.struct("_t", "_id", "billed_pallets")).alias("p")))
    billed = F.col("p.billed_pallets")
    pool = (billed.cast("decimal(12,0)") * pool_rate(billed, rules)).cast(MONEY)
    rows = asof.select(
        "staff_id", "year", "month",
        F.coalesce("w.attainment", F.lit("1.00").cast("decimal(3,2)")).alias("attainment"),
        F.coalesce("w.discount", F.lit(0).cast(MONEY)).alias("discount"),
        F.coalesce("w.gift_eligible", F.lit(True)).alias("gift_eligible"),
        F.coalesce(pool, F.lit(0).cast(MONEY)).alias("pool_applied"),
        F.coalesce("w.gift_amount", F.lit(0).cast(MONEY)).alias("gift_applied"),
        F.col("w.edited_at").alias("updated_at"))
    return _conform(rows, schemas.EVALUATIONS), rejected


def upsert_evaluations(evaluations: DataFrame, edits: DataFrame, staff: DataFrame,
                       pool_edits: DataFrame, rules: Rules = DEFAULT_RULES) -> tuple[DataFrame, DataFrame]:
    """The evaluations table after a batch of edits, and the rejected edits."""
    fresh, rejected = evaluations_from_edits(edits, staff, pool_edits, rules)
    keys = ["staff_id", "year", "month"]
    kept = _conform(evaluations, schemas.EVALUATIONS).join(fresh.select(*keys), keys, "left_anti")
    return kept.unionByName(fresh), rejected


def apply_staff_changes(staff: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply batched staff edits; returns (next staff, deleted ids, refused inserts).

    Per staff id only the latest change counts. Update keeps old values where
    the change is NULL; delete removes the row (and, through
    ``cascade_evaluations``, its evaluations); insert of a new id needs a name
    and defaults share to 0 and active to true. Changes to absent ids other
    than inserts are ignored.
    """
    cols = ["name", "business_unit", "cost_center", "role", "share", "active"]
    latest = _latest(changes, ["staff_id"], ["changed_at", "change_id"], ["action"] + cols, "c")
    s = staff.withColumn("_exists", F.lit(True))
    joined = derived_join(s, latest, "staff_id", "left")
    act = F.col("c.action")
    upd = act == "update"
    kept = joined.filter(act.isNull() | (act != "delete")).select(
        "staff_id", "tax_id",
        *[F.when(upd, F.coalesce(F.col(f"c.{c}"), F.col(c))).otherwise(F.col(c)).alias(c) for c in cols])
    inserts = latest.filter(F.col("c.action") == "insert").join(s.select("staff_id"), "staff_id", "left_anti")
    new_rows = inserts.filter(F.col("c.name").isNotNull()).select(
        "staff_id", F.lit(None).cast("string").alias("tax_id"),
        *[F.col(f"c.{c}").alias(c) for c in cols[:4]],
        F.coalesce("c.share", F.lit(0).cast("decimal(7,6)")).alias("share"),
        F.coalesce("c.active", F.lit(True)).alias("active"))
    refused = (latest.filter(F.col("c.action") == "insert")
               .join(s.select("staff_id", "_exists"), "staff_id", "left")
               .withColumn("reason", F.when(F.col("_exists").isNotNull(), F.lit("existing_id"))
                           .when(F.col("c.name").isNull(), F.lit("missing_name")))
               .filter(F.col("reason").isNotNull())
               .select("staff_id", F.col("c.change_id").alias("change_id"), "reason"))
    deleted = joined.filter(act == "delete").select("staff_id")
    return (_conform(kept, schemas.STAFF).unionByName(_conform(new_rows, schemas.STAFF)), deleted, refused)


def cascade_evaluations(evaluations: DataFrame, deleted_staff: DataFrame) -> DataFrame:
    """Evaluations without those of deleted staff."""
    return evaluations.join(deleted_staff.select("staff_id"), "staff_id", "left_anti")


def staff_bonus_sheet(staff: DataFrame, evaluations: DataFrame, pools: DataFrame,
                      year: int, month: int) -> DataFrame:
    """One bonus month's sheet for active staff; defaults where not evaluated."""
    ev = evaluations.filter((F.col("year") == year) & (F.col("month") == month)).drop("year", "month")
    pool = (pools.filter((F.col("year") == year) & (F.col("month") == month))
            .select(F.col("pool").alias("month_pool")))
    sheet = derived_join(staff.filter(F.col("active") == F.lit(True)).select("staff_id", "name", "share"),
                         ev, "staff_id", "left")
    return sheet.select(
        "staff_id", "name", "share",
        F.coalesce("attainment", F.lit("1.00").cast("decimal(3,2)")).alias("attainment"),
        F.coalesce("discount", F.lit(0).cast(MONEY)).alias("discount"),
        F.coalesce("gift_eligible", F.lit(True)).alias("gift_eligible"),
        F.coalesce("pool_applied", F.lit(0).cast(MONEY)).alias("pool_applied"),
        F.coalesce("gift_applied", F.lit(0).cast(MONEY)).alias("gift_applied"),
        pool.scalar().cast("decimal(12,0)").alias("month_pool"))


def workers_pot(pools: DataFrame, staff: DataFrame) -> DataFrame:
    """What each month's pool leaves for the workers once active staff have their shares (year, month, pot)."""
    share = staff.filter("active").agg(F.sum("share")).scalar()
    left = 1 - F.least(F.coalesce(share, F.lit(0)), F.lit(1))
    return pools.select("year", "month", (F.col("pool").cast(MONEY) * left).alias("pot"))


def part_of_pot(pot, moves, all_moves) -> F.Column:
    """A worker's payout: the pot in proportion to their moves among all workers of the period."""
    return F.round(F.when(F.col(all_moves) > 0, F.col(pot) * F.col(moves) / F.col(all_moves)).otherwise(0), 2)


def bonus_payouts(period_totals: DataFrame, workers: DataFrame, staff: DataFrame,
                  evaluations: DataFrame, pools: DataFrame,
                  rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Monthly payouts for workers and staff from pools, rankings and evaluations.

    No payout formula is recorded anywhere, so this one is our own stated rule:

    * bonus month (year, month) is the bonus period starting on the 16th of
      that month, and its pool is the stored pool of that month;
    * each active staff member earns ``pool_applied x share x attainment -
      discount`` (never below 0), plus ``gift_applied`` when gift-eligible;
      unevaluated staff take the evaluation defaults with the month's pool;
    * the workers' pot is the pool minus the active staff's shares of it, and
      is split among the period's ranked workers in proportion to their moves.

    Every step is an aggregate or an equi-join on (year, month); totals per
    month are computed once and joined back.
    """
    money = MONEY
    months = pools.select("year", "month", F.col("pool").cast(money).alias("pool"))
    per = period_totals.select(
        F.year("period_start").alias("year"), F.month("period_start").alias("month"),
        "username", "total_moves", "days")
    names = workers.select(F.upper("username").alias("username"), "name").dropDuplicates(["username"])
    moves = per.groupBy("year", "month").agg(F.sum("total_moves").alias("_moves"))
    active = staff.filter(F.col("active") == F.lit(True)).select("staff_id", "name", "share")
    ev = evaluations.select("staff_id", "year", "month", "attainment", "discount", "gift_eligible",
                            "pool_applied", "gift_applied")
    # Every active staff member is paid in every bonus month: each staff row is
    # expanded to the months between the first and last pool (two scalar
    # subqueries), then matched to the months that have a pool.
    first_month = pools.agg(F.min(F.make_date("year", "month", F.lit(1)))).scalar()
    last_month = pools.agg(F.max(F.make_date("year", "month", F.lit(1)))).scalar()
    expanded = active.select("*", F.explode(F.sequence(first_month, last_month,
                                                       F.expr("INTERVAL 1 MONTH"))).alias("_m"))
    sheet = derived_join(expanded.withColumns({"year": F.year("_m"), "month": F.month("_m")}).drop("_m"),
                         months, ["year", "month"], "inner")
    sheet = derived_join(sheet, ev, ["staff_id", "year", "month"], "left")
    pool_applied = F.coalesce("pool_applied", F.col("pool"))
    earned = F.greatest(
        pool_applied * F.coalesce("share", F.lit(0)) * F.coalesce("attainment", F.lit(1))
        - F.coalesce("discount", F.lit(0)), F.lit(0))
    gift = F.when(F.coalesce("gift_eligible", F.lit(True)), F.coalesce("gift_applied", F.lit(0))).otherwise(0)
    staff_pay = sheet.select(
        "year", "month", F.lit("staff").alias("kind"), F.col("staff_id").cast("string").alias("id"), "name",
        F.coalesce("share", F.lit(0)).cast("double").alias("basis"),
        F.round(earned + gift, 2).cast(money).alias("payout"))
    w = derived_join(derived_join(per, moves, ["year", "month"], "inner"), workers_pot(pools, staff), ["year", "month"], "inner")
    w = derived_join(w, names, "username", "left")
    worker_pay = w.select(
        "year", "month", F.lit("worker").alias("kind"), F.col("username").alias("id"), "name",
        F.col("total_moves").cast("double").alias("basis"),
        part_of_pot("pot", "total_moves", "_moves").cast(money).alias("payout"))
    return worker_pay.unionByName(staff_pay)
