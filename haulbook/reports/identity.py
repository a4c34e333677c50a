"""Audits of the tank numbers and crosswalk entries used to match tickets to tanks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook import codes
from haulbook.distributed.graphs import connected_components
from haulbook.distributed.joins import skew_join
from haulbook.distributed.spelling import find_nearest_spelling
from haulbook.functions.accounting import is_oil
from haulbook.operators import matching
from haulbook.operators.matching import SITE_KEY
from haulbook.reports.inbox import NO_MATCH, pending_reasons
from haulbook.sources.scratch import materialize


def _collect_tank_ids() -> Column:
    return F.sort_array(F.collect_list("tank_id"))


def _get_oil_tank_keys(tanks: DataFrame) -> DataFrame:
    return matching.with_tank_key(tanks.filter(is_oil())).select("tank_key", "tank_id")


def _filter_direct_candidates(inbox: DataFrame) -> DataFrame:
    return matching.filter_eligible(inbox).filter(matching.suits_direct_route())


def ambiguous_tank_numbers(inbox: DataFrame, tanks: DataFrame) -> DataFrame:
    """Return numbers shared by multiple oil tanks and the volume a load would double-count."""
    duplicate_keys = (
        _get_oil_tank_keys(tanks)
        .filter(F.col("tank_key") != "")
        .groupBy("tank_key")
        .agg(F.count("*").alias("tank_count"), _collect_tank_ids().alias("tank_ids"))
        .filter(F.col("tank_count") > 1)
    )
    pending_totals = (
        _filter_direct_candidates(inbox)
        .groupBy("tank_key")
        .agg(
            F.count("*").alias("pending_tickets"), F.sum("net_barrels").alias("barrels")
        )
    )
    surplus = (F.col("barrels") * (F.col("tank_count") - 1)).alias("surplus_barrels")
    affected = duplicate_keys.join(pending_totals, "tank_key", "left").fillna(
        0, ["pending_tickets", "barrels"]
    )
    return affected.select(
        "tank_key", "tank_count", "tank_ids", "pending_tickets", surplus
    )


def crosswalk_audit(crosswalk: DataFrame, tanks: DataFrame) -> DataFrame:
    """Return (lease, external id) keys that have multiple entries or do not map to one oil tank."""
    mapping_counts = (
        matching.get_tank_mappings(crosswalk).groupBy(*SITE_KEY, "tank_id").count()
    )
    oil_flags = tanks.select("tank_id", F.coalesce(is_oil(), F.lit(False)).alias("oil"))

    def entry_count_if(condition: Column) -> Column:
        return F.when(condition, F.col("count")).otherwise(0)

    is_oil_tank = F.col("oil")
    return (
        skew_join(mapping_counts, oil_flags, ["tank_id"], "left")
        .groupBy("lease", F.col("tank_key").alias("external_key"))
        .agg(
            F.sum("count").alias("row_count"),
            F.count_if(is_oil_tank).alias("oil_tanks"),
            F.max(entry_count_if(is_oil_tank)).alias("max_multiplier"),
            F.sum(entry_count_if(F.isnull(is_oil_tank))).alias("unknown_rows"),
            F.sum(entry_count_if(~is_oil_tank)).alias("non_oil_rows"),
        )
        .filter((F.col("row_count") != 1) | (F.col("oil_tanks") != 1))
    )


def route_disagreements(
    inbox: DataFrame, tanks: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Return pending tickets that the direct and mapped routes match to different tanks.

    Routes are compared once per lease and tank number, not per ticket. Tank ids are collected only
    for numbers matched by both routes, which avoids collecting the many tanks without a number.
    """
    tickets = _filter_direct_candidates(inbox).select(
        "record_id", *SITE_KEY, "net_barrels"
    )
    tickets = materialize(tickets, "candidates")
    oil_mappings = skew_join(
        matching.count_tank_mappings(crosswalk),
        tanks.filter(is_oil()),
        ["tank_id"],
        "semi",
    )
    used_mappings = skew_join(
        oil_mappings, tickets.select(*SITE_KEY).distinct(), SITE_KEY, "semi"
    )
    mapped = used_mappings.groupBy(*SITE_KEY).agg(
        _collect_tank_ids().alias("mapped_tanks")
    )
    mapped_keys = mapped.select("tank_key").distinct()
    direct_matches = skew_join(
        _get_oil_tank_keys(tanks), mapped_keys, ["tank_key"], "semi"
    )
    direct = direct_matches.groupBy("tank_key").agg(
        _collect_tank_ids().alias("direct_tanks")
    )
    conflicts = (
        skew_join(mapped, direct, ["tank_key"])
        .filter(F.col("direct_tanks") != F.col("mapped_tanks"))
        .withColumn(
            "shared_tanks", F.size(F.array_intersect("direct_tanks", "mapped_tanks"))
        )
    )
    return skew_join(tickets, conflicts, SITE_KEY).select(
        "record_id", "direct_tanks", "mapped_tanks", "shared_tanks", "net_barrels"
    )


def suggest_tank_numbers(
    inbox: DataFrame, tanks: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Fuzzy-match each unmatched tank number to the closest known number on the same lease.

    Known numbers come from the lease's processed tickets and crosswalk entries.
    """
    has_site_key = (F.col("lease") != "") & (F.col("tank_key") != "")
    unmatched_tickets = pending_reasons(inbox, tanks, crosswalk).filter(
        F.col("reason") == NO_MATCH
    )
    unmatched_keys = (
        matching.with_match_keys(unmatched_tickets)
        .filter(has_site_key)
        .groupBy(*SITE_KEY)
        .count()
    )

    processed = matching.with_match_keys(
        inbox.filter(F.col("record_status") == codes.PROCESSED)
    )
    known_keys = processed.select(*SITE_KEY).union(
        matching.get_tank_mappings(crosswalk).select(*SITE_KEY)
    )
    return find_nearest_spelling(
        unmatched_keys, known_keys.filter(has_site_key).distinct(), *SITE_KEY
    ).select(
        *SITE_KEY,
        F.col("count").alias("tickets"),
        F.col("nearest").alias("suggested_key"),
        "distance",
    )


def tank_identity_groups(tanks: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Groups of tanks that tickets confuse, through chains of shared numbers or crosswalk ids.

    The tanks that answer to one name are each linked to the least of them, not to one another.
    """
    has_key = F.col("tank_key") != ""
    tank_ids = tanks.select("tank_id")
    tank_keys = (
        matching.with_tank_key(tanks).filter(has_key).select("tank_key", "tank_id")
    )
    mappings = skew_join(
        matching.get_tank_mappings(crosswalk).filter(has_key),
        tank_ids,
        ["tank_id"],
        "semi",
    )

    min_tank_id = F.min("tank_id").alias("least_id")
    number_edges = skew_join(
        tank_keys.unionByName(mappings.drop("lease")),
        tank_keys.groupBy("tank_key").agg(min_tank_id),
        ["tank_key"],
    )
    mapping_edges = skew_join(
        mappings, mappings.groupBy(*SITE_KEY).agg(min_tank_id), SITE_KEY
    ).drop("lease")
    components = connected_components(
        number_edges.unionByName(mapping_edges).select("tank_id", "least_id")
    )

    members = components.toDF("tank_id", "group_id")
    group_sizes = members.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    tank_groups = tank_ids.join(members, "tank_id", "left")
    tank_groups = tank_groups.withColumn("group_id", F.coalesce("group_id", "tank_id"))
    return skew_join(tank_groups, group_sizes, ["group_id"], "left").fillna(
        {"group_size": 1}
    )
