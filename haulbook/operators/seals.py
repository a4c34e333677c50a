"""Valve seal history: each haul removes one seal and installs another."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook import codes
from haulbook.config import STANDARD_CONFIG, LoadConfig
from haulbook.distributed.concurrent import run_concurrently
from haulbook.distributed.joins import skew_join
from haulbook.distributed.merge import (
    ACTION_COL,
    INSERTED,
    UNCHANGED,
    UPDATED,
    as_struct,
    overwrite,
)
from haulbook.distributed.sieve import BloomFilter
from haulbook.functions.accounting import audit_columns, is_tank_seal
from haulbook.functions.text import normalize_text, is_not_blank
from haulbook.operators.pruning import build_date_pruning_filter
from haulbook.operators.seal_conflicts import (
    AFTER_ALL,
    BEFORE_ALL,
    FILED,
    FIT,
    NUMBER_KEY,
    REMOVAL,
    SLOT_KEY,
    resolve_slot_conflicts,
)
from haulbook.sources.scratch import materialize

# Flag column indicating whether any ticket in the batch removed the seal.
RETIRED = "_retired"


def _build_slot_key(
    date_col: str, ticket_number_col: str, config: LoadConfig
) -> Column:
    """Build a seal's slot key from its ticket number and date; null if either is null."""
    return F.concat(
        normalize_text(ticket_number_col, config),
        F.lit("@"),
        F.unix_date(date_col).cast("string"),
    )


def extract_seal_events(
    staged: DataFrame, config: LoadConfig = STANDARD_CONFIG
) -> DataFrame:
    """Return one event per staged row with a new seal; other rows do not affect the history.

    ``staged`` must include ``seal_type``. A ticket without a date or number gets a unique slot.
    """
    seal = F.struct(
        F.col("seal_on").alias("seal_number"),
        F.col("seal_off").alias("seal_number_removed"),
        "seal_type",
        F.col("record_date").alias("date_on"),
        F.col("ticket_number").alias("ticket_number_on"),
    )
    return staged.filter(is_not_blank("seal_on")).select(
        "record_id",
        "tank_id",
        "sequence",
        F.coalesce(
            _build_slot_key("record_date", "ticket_number", config), "record_id"
        ).alias("slot"),
        normalize_text("seal_on", config).alias("number"),
        normalize_text("seal_off", config).alias("removed_number"),
        seal.alias("seal"),
    )


def _build_history_key_columns(config: LoadConfig) -> dict[str, Column]:
    """Build the ``slot``, ``number`` and ``tank_id`` key expressions for the seal history."""
    slot = _build_slot_key("date_on", "ticket_number_on", config)
    return {
        "slot": slot,
        "number": normalize_text("seal_number", config),
        "tank_id": F.col("object_id"),
    }


def _filter_seals_by_keys(
    seals: DataFrame, keys: DataFrame, config: LoadConfig
) -> DataFrame:
    """Return the tank seals that match ``keys`` on ``NUMBER_KEY`` or ``SLOT_KEY``."""
    join_keys = {
        name: expr
        for name, expr in _build_history_key_columns(config).items()
        if name in keys.columns
    }
    return skew_join(seals.filter(is_tank_seal()), keys.distinct(), join_keys, "semi")


def _select_removals(events: DataFrame) -> DataFrame:
    return events.selectExpr("removed_number AS number", "tank_id", "sequence")


def unseen_seals(
    events: DataFrame, seals: DataFrame, config: LoadConfig = STANDARD_CONFIG
) -> DataFrame:
    """Return the events whose new seal number matches no active or retired seal on their tank."""
    existing_keys = (
        seals.filter(is_tank_seal())
        .withColumns(_build_history_key_columns(config))
        .select(*NUMBER_KEY)
    )
    return skew_join(events, existing_keys.distinct(), NUMBER_KEY, "anti")


def filter_affected_seals(
    seals: DataFrame, events: DataFrame, config: LoadConfig
) -> DataFrame:
    """Return the few history rows the events could read or change. May contain duplicates."""
    number_keys = events.select(*NUMBER_KEY).union(
        _select_removals(events).select(*NUMBER_KEY)
    )
    slot_keys = events.select(*SLOT_KEY)
    return _filter_seals_by_keys(seals, number_keys, config).unionByName(
        _filter_seals_by_keys(seals, slot_keys, config)
    )


def _steps(events: DataFrame, existing_seals: DataFrame) -> DataFrame:
    """Union installations, removals and existing seals as the input to conflict resolution."""
    installs = events.select(
        *NUMBER_KEY, "slot", "sequence", "seal", F.lit(FIT).alias("kind")
    )
    removals = _select_removals(events).withColumn("kind", F.lit(REMOVAL))
    initial_state_cols = {"sequence": F.lit(BEFORE_ALL), "kind": F.lit(FILED)}
    return (
        installs.unionByName(removals, allowMissingColumns=True)
        .unionByName(
            existing_seals.select(*NUMBER_KEY, "slot").withColumns(initial_state_cols),
            allowMissingColumns=True,
        )
        .filter(F.isnotnull("number"))
    )


def _resolve_existing_seals(
    existing_seals: DataFrame, slots: DataFrame, removals: DataFrame
) -> DataFrame:
    """Return the renumbering ``_fit`` and the ``RETIRED`` flag per existing slot and number.

    A removal matches a seal's original number only until an installation replaces that number.
    """
    first_removals = removals.groupBy(*NUMBER_KEY).agg(
        F.min("sequence").alias("removal")
    )
    outcomes = skew_join(
        skew_join(existing_seals, slots, SLOT_KEY, "left"),
        first_removals,
        NUMBER_KEY,
        "left",
    )
    removed_before_renumbering = F.col("removal") < F.coalesce(
        "_fit.since", F.lit(AFTER_ALL)
    )
    is_retired = removed_before_renumbering | F.col("_fit.retired")
    return outcomes.select(*NUMBER_KEY, "slot", "_fit", is_retired.alias(RETIRED))


def _build_new_seals(empty_slots: DataFrame, config: LoadConfig) -> DataFrame:
    """Build a seal row for each empty slot with an installation. The seal number is set later."""
    return empty_slots.select(
        F.col("tank_id").alias("object_id"),
        F.lit(codes.TANK_OBJECT_TYPE).alias("object_type"),
        F.lit(config.new_on_flag).alias("on_flag"),
        "_fit.first.date_on",
        F.lit(codes.SEAL_TIME_ON).alias("time_on"),
        F.lit(codes.OPEN_END_DATE).alias("date_off"),
        "_fit.first.ticket_number_on",
        "_fit",
        F.col("_fit.retired").alias(RETIRED),
        F.lit(INSERTED).alias(ACTION_COL),
    )


def apply_seal_events(
    seals: DataFrame,
    events: DataFrame,
    run_time: datetime,
    config: LoadConfig = STANDARD_CONFIG,
) -> DataFrame:
    """Apply the output of ``extract_seal_events`` in sequence and return the full seal history.

    Each event first upserts its new seal, unless that number already exists for the tank: it
    renumbers the seals with the same date and ticket number, or inserts one if none match. It then
    retires every seal that has the removed number at that point. ``ACTION_COL`` marks inserted and
    renumbered seals, and ``RETIRED`` marks removed ones. ``date_off`` is never updated.
    """
    key_cols = _build_history_key_columns(config)
    affected_seals = filter_affected_seals(seals, events, config).withColumns(key_cols)
    existing_seals = materialize(
        affected_seals.select(*key_cols, "date_on").distinct(), "filed-seals"
    )
    slots, date_filter, bloom_filter = run_concurrently(
        seals.sparkSession,
        lambda: materialize(
            resolve_slot_conflicts(_steps(events, existing_seals)), "slots"
        ),
        lambda: build_date_pruning_filter(existing_seals, 0, "date_on")
        | F.isnull("date_on"),
        lambda: BloomFilter(
            existing_seals.select(*NUMBER_KEY).union(existing_seals.select(*SLOT_KEY))
        ),
    )
    candidate_slots, _ = bloom_filter.split(slots, *SLOT_KEY)
    removals, _ = bloom_filter.split(_select_removals(events), *NUMBER_KEY)
    outcomes = _resolve_existing_seals(
        existing_seals.select(*key_cols).distinct(), candidate_slots, removals
    )
    candidate_seals, unmatched_seals = bloom_filter.split(
        seals.filter(date_filter), *map(key_cols.get, NUMBER_KEY)
    )
    unaffected_seals = seals.filter(~date_filter).unionByName(unmatched_seals)
    empty_slots = bloom_filter.join(
        slots, existing_seals.select(*SLOT_KEY).distinct(), SLOT_KEY, "anti"
    )
    joined = skew_join(
        candidate_seals, outcomes, key_cols, "left", is_tank_seal(), nulls_match=True
    )
    merged = joined.withColumn(
        ACTION_COL, F.when(F.isnotnull("_fit"), UPDATED)
    ).unionByName(_build_new_seals(empty_slots, config), allowMissingColumns=True)
    numbered = overwrite(
        merged, F.col("_fit.last").dropFields("date_on", "ticket_number_on")
    )

    on_flag = F.when(F.col(RETIRED), codes.SEAL_RETIRED).otherwise(F.col("on_flag"))
    update_values = as_struct({"on_flag": on_flag, **audit_columns(run_time, config)})
    updated = overwrite(
        numbered, F.when(F.col(RETIRED) | F.isnotnull("_fit"), update_values)
    )
    full_history = unaffected_seals.unionByName(
        updated.drop("_fit"), allowMissingColumns=True
    )
    return full_history.fillna({ACTION_COL: UNCHANGED, RETIRED: False})
