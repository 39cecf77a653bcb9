"""Scalar rules of the productivity model as Spark column expressions.

They stay inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floorpace.settings import DEFAULT_RULES, Rules


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock(ts, zone: str | None = None) -> Column:
    """Local wall-clock time of a scan.

    Timestamps without zone are already local and pass through. A zone turns a
    UTC wall-clock value into the zone's local time, daylight saving included.
    """
    ts = _col(ts)
    if zone is None:
        return ts
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts.cast(T.TimestampNTZType()))


def microseconds(span) -> Column:
    """A span between two times in microseconds."""
    part = lambda name, us: (F.extract(F.lit(name), _col(span)) * F.lit(us).cast("long")).cast("long")
    return part("DAY", 86_400_000_000) + part("HOUR", 3_600_000_000) + part("MINUTE", 60_000_000) + part("SECOND", 1_000_000)


def in_shift(ts, rules: Rules = DEFAULT_RULES, zone: str | None = None) -> Column:
    """True while the hour is at most the last shift hour (00:00:00 to 18:59:59)."""
    return F.hour(wall_clock(ts, zone)) <= F.lit(rules.last_shift_hour)


def valid_move(from_loc, to_loc, rules: Rules = DEFAULT_RULES) -> Column:
    """A real change of location: both known, different, and not from the sentinel.

    Moving *to* the sentinel counts. Comparison is exact and the result is never NULL.
    """
    frm, to = _col(from_loc), _col(to_loc)
    return F.coalesce((to != frm) & (frm != F.lit(rules.no_location)), F.lit(False))


def work_day(ts, zone: str | None = None) -> Column:
    """The local day a scan belongs to."""
    return F.to_date(wall_clock(ts, zone))


def calendar_fields(day) -> dict[str, Column]:
    """ISO weekday (1 Monday), ISO week, calendar month and calendar year.

    The week is ISO while the year is the calendar year, so 2024-12-30 is week 1
    of 2024, as the stored tables have always reported it.
    """
    d = _col(day)
    return {
        "weekday": (F.weekday(d) + 1).cast("int"),
        "week": F.weekofyear(d).cast("int"),
        "month": F.month(d).cast("int"),
        "year": F.year(d).cast("int"),
    }


def week_start(day) -> Column:
    """Monday on or before the day."""
    return F.trunc(_col(day), "week")


def effective_hours(shift_hours, efficiency) -> Column:
    """Shift hours times efficiency, rounded half away from zero to 2 places."""
    return F.round(_col(shift_hours) * _col(efficiency), 2).cast(T.DecimalType(5, 2))


def weighted_pallets(client, pallets, rules: Rules = DEFAULT_RULES) -> Column:
    """Pallets of a line, multiplied for the special client (upper-cased, untrimmed)."""
    p = _col(pallets).cast("long")
    return F.when(F.upper(_col(client)) == F.lit(rules.special_client),
                  p * F.lit(rules.special_multiplier)).otherwise(p)


def moves_per_hour(total, hours, scale_type: T.DecimalType = T.DecimalType(8, 2)) -> Column:
    """round(total / hours, 2), halves away from zero, or 0 without positive hours.

    Computed exactly in integers: with h = hours in hundredths, the rate in
    hundredths is floor((20000 * |total| + h) / (2 * h)) with the sign of total.
    Decimal division would round twice (to its own scale, then to 2 places),
    which is wrong for large hour sums.
    """
    t = _col(total).cast("long")
    # Hours in hundredths, NULL unless positive so nothing divides by zero.
    h = F.when(_col(hours) > 0, (_col(hours) * F.lit(100)).cast("long"))
    num = F.abs(t) * F.lit(20000) + h
    den = h * F.lit(2)
    # (num - num mod den) / den is an exact integer quotient, so the division
    # cannot round.
    hundredths = F.signum(t).cast("long") * ((num - F.pmod(num, den)) / den).cast("long")
    exact = (hundredths.cast(T.DecimalType(22, 0)) / F.lit(100)).cast(scale_type)
    return F.when(_col(hours) > 0, exact).otherwise(F.lit(0).cast(scale_type))


def ratio_2dp(numerator, denominator) -> Column:
    """numerator / denominator of two integer columns, rounded half away from zero
    to 2 places, exactly (decimal(20,2)); NULL when the denominator is not positive."""
    n = _col(numerator).cast("long")
    d = F.when(_col(denominator) > 0, _col(denominator).cast("long"))
    num = F.abs(n) * F.lit(200) + d
    den = d * F.lit(2)
    hundredths = F.signum(n).cast("long") * ((num - F.pmod(num, den)) / den).cast("long")
    return (hundredths.cast(T.DecimalType(22, 0)) / F.lit(100)).cast(T.DecimalType(20, 2))


def bonus_period_start(day, rules: Rules = DEFAULT_RULES) -> Column:
    """First day of the bonus period holding the day (periods start on the 16th)."""
    shift = rules.period_start_day - 1
    return F.date_add(F.trunc(F.date_sub(_col(day), shift), "month"), shift)


def bonus_period_end(period_start) -> Column:
    """Last day of a bonus period: the day before the next period starts."""
    return F.date_sub(F.add_months(_col(period_start), 1), 1)


def pool_rate(billed, rules: Rules = DEFAULT_RULES) -> Column:
    """Rate per pallet of the tier holding the billed amount; NULL stays NULL."""
    b = _col(billed)
    expr = None
    for bound, rate in rules.pool_tiers:
        cond = b <= F.lit(bound)
        expr = F.when(cond, F.lit(rate)) if expr is None else expr.when(cond, F.lit(rate))
    expr = expr.otherwise(F.lit(rules.pool_top_rate))
    return F.when(b.isNull(), F.lit(None)).otherwise(expr).cast(T.DecimalType(6, 0))
