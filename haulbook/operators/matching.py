"""Match tickets to tanks, either by the hauler's tank number or through the crosswalk.

A ticket whose number matches several tanks is booked on each of them, so the joins may fan out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook import codes
from haulbook.config import DIRECT, MAPPED, STANDARD_CONFIG, LoadConfig
from haulbook.distributed.joins import skew_join
from haulbook.functions.accounting import is_oil
from haulbook.functions.text import normalize_text, is_not_blank, normalize_key
from haulbook.operators.inbox import filter_well_formed_tickets, scan_pending
from haulbook.sources.schemas import SCHEMAS
from haulbook.sources.scratch import materialize

# Normalized join key that identifies a ticket's tank.
SITE_KEY = ("lease", "tank_key")

_TANK_COLUMNS = (
    "tank_id",
    "tank_name",
    "product_code",
    "product_type",
    "hauler_id",
    "state_id",
)


def has_loadable_type(config: LoadConfig = STANDARD_CONFIG) -> Column:
    """Check that the ticket type is present and not a skipped type. Never evaluates to null."""
    return F.isnotnull("ticket_type") & ~F.col("ticket_type").isin(
        *config.skipped_ticket_types
    )


def has_usable_tank_number(config: LoadConfig = STANDARD_CONFIG) -> Column:
    """Check that the tank number is not null or a placeholder; ``001`` does not match ``1``."""
    placeholders = [
        normalize_text(F.lit(number), config)
        for number in config.placeholder_tank_numbers
    ]
    return F.isnotnull("tank_number") & ~normalize_text("tank_number", config).isin(
        placeholders
    )


def suits_direct_route() -> Column:
    """Check that a parsed ticket has the tank number and positive net volume the direct route needs."""
    return is_not_blank("tank_number") & (F.col("net_barrels") > 0)


def with_match_keys(
    tickets: DataFrame, config: LoadConfig = STANDARD_CONFIG
) -> DataFrame:
    """Add the normalized join keys ``lease`` and ``tank_key``."""
    keys = (
        normalize_text("lease_number", config),
        normalize_key("tank_number", config),
    )
    return tickets.withColumns(dict(zip(SITE_KEY, keys)))


def filter_eligible(
    inbox: DataFrame, config: LoadConfig = STANDARD_CONFIG
) -> DataFrame:
    """Return the pending tickets eligible for either route, with typed columns and join keys."""
    pending = scan_pending(inbox, config.received_before).select(*SCHEMAS["inbox"])
    eligible = pending.filter(
        has_loadable_type(config) & has_usable_tank_number(config)
    )
    return with_match_keys(filter_well_formed_tickets(eligible), config)


def with_tank_key(tanks: DataFrame, config: LoadConfig = STANDARD_CONFIG) -> DataFrame:
    """Add ``tank_key``, the normalized hauler tank number."""
    return tanks.withColumn("tank_key", normalize_key("hauler_tank_number", config))


def get_tank_mappings(
    crosswalk: DataFrame, config: LoadConfig = STANDARD_CONFIG
) -> DataFrame:
    """Return the crosswalk's valid tank entries as ``lease``, ``tank_key`` and ``tank_id``."""
    entries = crosswalk.filter(
        normalize_text("kind", config) == normalize_text(F.lit(codes.TANK_KIND), config)
    )
    return entries.dropna(subset=["lease_number", "external_id"]).select(
        normalize_text("lease_number", config).alias("lease"),
        normalize_key("external_id", config).alias("tank_key"),
        "tank_id",
    )


def count_tank_mappings(
    crosswalk: DataFrame, config: LoadConfig = STANDARD_CONFIG
) -> DataFrame:
    """Return the distinct tank mappings, with the number of entries for each as ``match_count``.

    Deduplicating before the join with the tickets prevents repeated entries from fanning out
    the batch.
    """
    grouped = get_tank_mappings(crosswalk, config).groupBy(*SITE_KEY, "tank_id")
    return grouped.agg(F.count("*").alias("match_count"))


def oil_tanks(tanks: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the oil tanks, with the columns needed to book a ticket."""
    return tanks.filter(is_oil()).select(*_TANK_COLUMNS, *extra_columns)


def match_direct(
    tickets: DataFrame, tanks: DataFrame, config: LoadConfig = STANDARD_CONFIG
) -> DataFrame:
    """Join eligible tickets to oil tanks on tank number, regardless of lease."""
    keyed_tanks = oil_tanks(with_tank_key(tanks, config), "tank_key")
    matched = skew_join(tickets.filter(suits_direct_route()), keyed_tanks, ["tank_key"])
    return matched.withColumns(
        {"route": F.lit(DIRECT), "match_count": F.lit(1).cast("bigint")}
    )


def match_crosswalk(
    tickets: DataFrame,
    crosswalk: DataFrame,
    tanks: DataFrame,
    config: LoadConfig = STANDARD_CONFIG,
) -> DataFrame:
    """Join eligible tickets to oil tanks through the crosswalk, on lease and tank number."""
    mapped = skew_join(tickets, count_tank_mappings(crosswalk, config), SITE_KEY)
    return skew_join(mapped, oil_tanks(tanks), ["tank_id"]).withColumn(
        "route", F.lit(MAPPED)
    )


def match_either(
    tickets: DataFrame,
    crosswalk: DataFrame,
    tanks: DataFrame,
    config: LoadConfig = STANDARD_CONFIG,
) -> DataFrame:
    """Return each ticket's direct matches, falling back to its crosswalk matches.

    A ticket's route does not depend on the output of the first pass, so one scan of the tickets
    serves both passes. ``tickets`` may be a streaming DataFrame.
    """
    keyed_tanks = with_tank_key(tanks.filter(is_oil()), config)
    direct_lookup = keyed_tanks.selectExpr("tank_key", "tank_id AS direct_id")
    no_direct_match = F.isnull("direct_id")
    joined = skew_join(
        tickets, direct_lookup, ["tank_key"], "left", where=suits_direct_route()
    )
    joined = skew_join(
        joined,
        count_tank_mappings(crosswalk, config),
        SITE_KEY,
        "left",
        where=no_direct_match,
    )
    match_columns = {
        "tank_id": F.coalesce("direct_id", "tank_id"),
        "match_count": F.coalesce("match_count", F.lit(1)),
        "route": F.when(no_direct_match, MAPPED).otherwise(DIRECT),
    }
    return skew_join(
        joined.withColumns(match_columns).drop("direct_id"),
        oil_tanks(tanks),
        ["tank_id"],
    )


def match_by_site(
    tickets: DataFrame, match_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``match_fn(tickets)`` while joining the full set of tickets only once.

    Tickets with the same ``SITE_KEY`` and direct-route eligibility match the same tanks, so only one
    per group is matched. A stream cannot be grouped up front and is passed straight to ``match_fn``.
    """
    if tickets.isStreaming:
        return match_fn(tickets)
    join_keys = ["tank_key", "lease", "_suits_direct"]
    eligibility_columns = ["tank_number", "net_barrels"]
    keyed = tickets.withColumn("_suits_direct", suits_direct_route())
    sites = materialize(
        keyed.select(*join_keys, *eligibility_columns).dropDuplicates(join_keys),
        "sites",
    )
    site_matches = materialize(match_fn(sites).drop(*eligibility_columns), "targets")
    return skew_join(keyed, site_matches, join_keys, nulls_match=True).drop(
        "_suits_direct"
    )
