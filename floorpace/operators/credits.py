"""Pallet credits from the hand-written shift log.

The WMS records only one of the two people who handle a pallet, so the shift
log credits the other: OUT lines credit the receiver (and, for the special
client, the forklift driver too, both doubled); IN lines credit the forklift
driver, never doubled. Hand-typed names are resolved to logins through the
alias table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorpace.functions import weighted_pallets
from floorpace.operators.joins import small_side
from floorpace.settings import DEFAULT_RULES, Rules


def alias_lookup(aliases: DataFrame) -> DataFrame:
    """Aliases keyed by their upper-cased text, pointing at upper-cased logins."""
    return aliases.select(F.upper("alias").alias("_alias_key"),
                          F.upper("username").alias("_alias_user"))


def resolve_names(df: DataFrame, name_col: str, aliases: DataFrame,
                  rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``username`` (and ``via_alias``) for a hand-typed name column.

    A name resolves through every alias equal to it case-insensitively, one
    row per matching alias; with no match it stands for itself, upper-cased.
    Nothing is trimmed and there is no fuzzy matching.
    """
    lookup = small_side(alias_lookup(aliases), rules)
    joined = df.join(lookup, F.upper(F.col(name_col)) == F.col("_alias_key"), "left")
    return joined.withColumns({
        "username": F.coalesce(F.col("_alias_user"), F.upper(F.col(name_col))),
        "via_alias": F.col("_alias_user").isNotNull(),
    }).drop("_alias_key", "_alias_user")


def _dated(log: DataFrame) -> DataFrame:
    return log.filter(F.col("day").isNotNull())


def outbound_credits(log: DataFrame, aliases: DataFrame,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Credits of OUT lines: (username, day, credited_as, pallets), a multiset.

    The receiver is credited the line's pallets (doubled for the special
    client); for the special client the forklift driver is credited the
    doubled pallets as well. Repeated lines credit again, and one person in
    both roles is credited twice. NULL pallets stay NULL.
    """
    out = _dated(log).filter(F.upper("flow") == F.lit(rules.flow_out))
    special = F.upper("client") == F.lit(rules.special_client)
    pallets = weighted_pallets("client", "pallets", rules)
    credit = F.struct
    receiver = F.when(F.col("received_by").isNotNull(),
                      credit(F.col("received_by").alias("name"),
                             F.lit("receiver").alias("credited_as"),
                             pallets.alias("pallets")))
    dispatcher = F.when(special & F.col("dispatched_by").isNotNull(),
                        credit(F.col("dispatched_by").alias("name"),
                               F.lit("dispatcher").alias("credited_as"),
                               (F.col("pallets").cast("long")
                                * F.lit(rules.special_multiplier)).alias("pallets")))
    credits = (
        out.select("day", F.filter(F.array(receiver, dispatcher), lambda c: c.isNotNull()).alias("c"))
        .select("day", F.inline("c"))
    )
    return (resolve_names(credits, "name", aliases, rules)
            .select("username", "day", "credited_as", "pallets"))


def inbound_credits(log: DataFrame, aliases: DataFrame,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Credits of IN lines to the forklift driver: (username, day, pallets), never doubled."""
    lines = (_dated(log)
             .filter((F.upper("flow") == F.lit(rules.flow_in)) & F.col("dispatched_by").isNotNull())
             .select("day", F.col("dispatched_by").alias("name"),
                     F.col("pallets").cast("long").alias("pallets")))
    return resolve_names(lines, "name", aliases, rules).select("username", "day", "pallets")


def pallets_out_daily(log: DataFrame, aliases: DataFrame,
                      rules: Rules = DEFAULT_RULES) -> DataFrame:
    """OUT pallet credits summed per credited login and day (NULL if all NULL)."""
    return (outbound_credits(log, aliases, rules).groupBy("username", "day")
            .agg(F.sum("pallets").alias("pallets_out")))


def pallets_in_daily(log: DataFrame, aliases: DataFrame,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """IN pallets summed per forklift driver and day (0 if all NULL)."""
    return (inbound_credits(log, aliases, rules).groupBy("username", "day")
            .agg(F.coalesce(F.sum("pallets"), F.lit(0).cast("long")).alias("pallets_in")))


def resolve_log_names(log: DataFrame, aliases: DataFrame,
                      rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every typed name with the login(s) it is credited to and its line count.

    Names are taken as typed from both name columns of any line. ``lines``
    counts the lines holding the name in either column, each line once.
    """
    names = (log.select(F.explode(F.array_distinct(F.filter(
                 F.array("received_by", "dispatched_by"), lambda n: n.isNotNull()))).alias("name"))
             .groupBy("name").agg(F.count(F.lit(1)).alias("lines")))
    return (resolve_names(names, "name", aliases, rules)
            .select("name", F.col("username").alias("resolved"), "via_alias", "lines")
            .dropDuplicates(["name", "resolved"]))
