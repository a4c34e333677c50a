"""Determine which seal installs take effect when tickets are applied sequentially.

A ticket installs its seal number unless the tank already has that number. An install overwrites
its *slot*, the seals recorded under the same date and ticket number, which releases their previous
numbers. Whether an install takes effect can therefore depend on whether an earlier one did.

The input, ``steps``, is an event table with ``tank_id``, ``number``, ``slot``, ``sequence`` and
``kind``: an existing seal (``FILED``), a ticket's install of a ``seal`` (``FIT``), or a ``REMOVAL``.
A number that shares no slot with another number can never be released, so a single aggregation
resolves it. Only the rest, typically the few corrected tickets, must be replayed in order.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulbook.distributed.bags import change_set
from haulbook.distributed.joins import skew_join
from haulbook.distributed.merge import as_struct
from haulbook.distributed.ordered import (
    RANGE_BUCKET_COL,
    group_limit,
    hot_groups,
    with_row_number,
)
from haulbook.distributed.sieve import BloomFilter
from haulbook.sources.scratch import materialize

# Event kinds, in the order they are applied when their sequence values tie.
FILED, FIT, REMOVAL = 0, 1, 2

# Sentinel sequence values that sort before and after those of all tickets.
BEFORE_ALL, AFTER_ALL = "", "~"

NUMBER_KEY = ("number", "tank_id")
SLOT_KEY = ("slot", "tank_id")

# Number of events per slice (range bucket) of a hot tank. Defaults to the per-task group size limit.
SLICE_STEPS_SETTING = "spark.haulbook.sealSliceSteps"

_SLICE_KEY = ("tank_id", RANGE_BUCKET_COL)

# Sentinel slice index that sorts after all real ones.
_MAX_SEQUENCE = 2**31 - 1


def _is_kind(kind: int) -> Column:
    return F.col("kind") == kind


def resolve_slot_conflicts(steps: DataFrame) -> DataFrame:
    """Summarize the effective installs of each overwritten slot in a ``_fit`` struct.

    Its fields are ``since`` (the sequence of the first install), ``first`` and ``last`` (the ``seal``
    of the first and last install), and ``retired`` (whether any was removed while in the slot).
    """
    replaceable = materialize(_find_replaceable_numbers(steps), "freeable")
    bloom_filter = BloomFilter(replaceable)
    replayed = _replay_tanks(
        materialize(
            bloom_filter.join(steps, replaceable, NUMBER_KEY, "semi"), "contested"
        )
    )
    install_sequence = F.when(_is_kind(FIT), F.col("sequence"))
    aggregated_installs = _build_fit_struct(
        F.min(install_sequence),
        F.min_by("seal", install_sequence),
        F.max_by("seal", install_sequence),
        F.bool_or(_is_kind(REMOVAL)),
    )
    # A number that is never released is the only one in its slot, so there is nothing to aggregate.
    permanent = _get_first_fits(
        bloom_filter.join(steps, replaceable, NUMBER_KEY, "anti")
    )
    single_install = _build_fit_struct(
        *map(F.col, ("sequence", "seal", "seal", "retired"))
    )
    return permanent.select(*SLOT_KEY, single_install).unionByName(
        replayed.groupBy(*SLOT_KEY).agg(aggregated_installs)
    )


def _build_fit_struct(
    since: Column, first: Column, last: Column, retired: Column
) -> Column:
    fields = {"since": since, "first": first, "last": last, "retired": retired}
    return as_struct(fields).alias("_fit")


def _find_replaceable_numbers(steps: DataFrame) -> DataFrame:
    """Return the seal numbers in slots where an install could replace one number with another."""
    slot_events = steps.filter(F.isnotnull("slot"))
    has_conflict = (F.min("number") != F.max("number")) & F.bool_or(_is_kind(FIT))
    conflicting_slots = (
        slot_events.groupBy(*SLOT_KEY).agg(has_conflict.alias("mixed")).filter("mixed")
    )
    return (
        skew_join(slot_events, conflicting_slots, SLOT_KEY, "semi")
        .select(*NUMBER_KEY)
        .distinct()
    )


def _get_first_fits(steps: DataFrame) -> DataFrame:
    """Return the first install of each never-released number, unless the number already exists."""
    holder = F.struct("kind", "slot", "sequence", "seal")
    first_holder = F.min_by(holder, F.when(~_is_kind(REMOVAL), F.col("sequence")))
    last_removal = F.max(
        F.when(_is_kind(REMOVAL), F.col("sequence")).otherwise(BEFORE_ALL)
    )
    per_number = steps.groupBy(*NUMBER_KEY).agg(
        first_holder.alias("first"), last_removal.alias("removal")
    )
    retired = F.col("removal") >= F.col("first.sequence")
    return per_number.select("tank_id", "first.*", retired.alias("retired")).filter(
        _is_kind(FIT)
    )


def _replay(steps: DataFrame) -> DataFrame:
    """Replay events in order within each tank and ``RANGE_BUCKET_COL``.

    Returns the effective installs and the removals that apply to them, each with the install's slot.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def replay_partition(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        current_key = None
        for batch in batches:
            affected_slots = []
            columns = ("kind", "number", "slot", "tank_id", RANGE_BUCKET_COL)
            for kind, number, slot, *key in zip(
                *(batch[name].to_pylist() for name in columns)
            ):
                if key != current_key:
                    current_key = key
                    ref_counts = Counter()
                    numbers_by_slot = defaultdict(list)
                    slot_by_number = {}
                affected_slots.append(None)
                if kind == FILED:
                    ref_counts[number] += 1
                    numbers_by_slot[slot].append(number)
                elif kind == FIT and not ref_counts[number]:
                    ref_counts.subtract(numbers_by_slot[slot])
                    ref_counts[number], numbers_by_slot[slot] = 1, [number]
                    affected_slots[-1] = slot_by_number[number] = slot
                elif kind == REMOVAL and ref_counts[number]:
                    affected_slots[-1] = slot_by_number.get(number)
            yield batch.append_column(
                "affected", pa.array(affected_slots, batch["slot"].type)
            )

    partitioned = steps.repartition("tank_id", RANGE_BUCKET_COL)
    sorted_events = partitioned.sortWithinPartitions(
        "tank_id", RANGE_BUCKET_COL, "sequence", "kind"
    )
    replayed = sorted_events.mapInArrow(
        replay_partition, StructType(list(steps.schema)).add("affected", "string")
    )
    effective = replayed.filter(
        F.isnotnull("affected") & (F.col("sequence") != BEFORE_ALL)
    )
    return effective.drop("slot").withColumnRenamed("affected", "slot")


def _replay_tanks(steps: DataFrame) -> DataFrame:
    """Replay regular tanks in a single pass, and hot tanks too large for one task in slices."""
    hot_tanks = hot_groups(steps, ["tank_id"])
    if hot_tanks.isEmpty():
        return _replay(steps.withColumn(RANGE_BUCKET_COL, F.lit(0)))
    hot_tanks = materialize(hot_tanks, "hot-tanks")
    regular, skewed = (
        skew_join(steps, hot_tanks, ["tank_id"], how) for how in ("anti", "semi")
    )
    return _replay(regular.withColumn(RANGE_BUCKET_COL, F.lit(0))).unionByName(
        _replay_in_slices(skewed)
    )


def _replay_in_slices(steps: DataFrame) -> DataFrame:
    """Compute ``_replay`` by fixed-point iteration for tanks with too many events for one task.

    Events are split into consecutive, equal-sized slices, independent of cluster size. All slices
    are replayed in parallel, each from an estimated initial state. The output gives the next
    estimate, and slices whose initial state changed are replayed until none changes. A slice depends
    only on earlier ones, so each iteration finalizes at least one more slice, and the only fixed
    point is the sequential result. In practice this converges in a few iterations.
    """
    spark = steps.sparkSession
    slice_size = int(spark.conf.get(SLICE_STEPS_SETTING, str(group_limit(spark))))
    existing_seals = steps.filter(_is_kind(FILED)).select(*NUMBER_KEY, "slot")
    events = with_row_number(
        steps.filter(~_is_kind(FILED)), ["tank_id"], ["sequence", "kind"]
    )
    sliced = events.withColumn(
        RANGE_BUCKET_COL, ((F.col("position") - 1) / slice_size).cast("int")
    )
    events = materialize(sliced.drop("position"), "acts")
    referenced_numbers = events.select(*NUMBER_KEY, RANGE_BUCKET_COL).distinct()
    state = _build_slice_initial_state(referenced_numbers, existing_seals, events)
    replayed = materialize(
        _replay(events.unionByName(state, allowMissingColumns=True)), "played"
    )
    while True:
        previous_state = state
        state = _build_slice_initial_state(referenced_numbers, existing_seals, replayed)
        stale_slices = materialize(
            change_set(previous_state, state).select(*_SLICE_KEY).distinct(), "stale"
        )
        if stale_slices.isEmpty():
            return replayed
        to_replay = skew_join(
            events.unionByName(state, allowMissingColumns=True),
            stale_slices,
            _SLICE_KEY,
            "semi",
        )
        unchanged = skew_join(replayed, stale_slices, _SLICE_KEY, "anti")
        replayed = materialize(unchanged.unionByName(_replay(to_replay)), "played")


def _build_slice_initial_state(
    referenced_numbers: DataFrame, existing_seals: DataFrame, events: DataFrame
) -> DataFrame:
    """Build seed events that restore the state of each slice's seal numbers at its start."""
    last_number = F.max_by("number", "sequence").alias("number")
    overwrites = (
        events.filter(_is_kind(FIT))
        .groupBy(*SLOT_KEY, RANGE_BUCKET_COL)
        .agg(last_number)
    )
    holders = _get_fitted_holders(referenced_numbers, overwrites).unionByName(
        _get_existing_holders(referenced_numbers, overwrites, existing_seals)
    )
    return materialize(holders.withColumn("sequence", F.lit(BEFORE_ALL)), "holders")


def _get_fitted_holders(
    referenced_numbers: DataFrame, overwrites: DataFrame
) -> DataFrame:
    """Return each number's latest install in an earlier slice, unless its slot was since overwritten.

    Each window partition has at most one row per slice.
    """
    valid_until = F.lead(RANGE_BUCKET_COL, default=_MAX_SEQUENCE).over(
        Window.partitionBy(*SLOT_KEY).orderBy(RANGE_BUCKET_COL)
    )
    installs = overwrites.withColumn("until", valid_until).groupBy(
        *NUMBER_KEY, RANGE_BUCKET_COL
    )
    holders = installs.agg(F.max(F.struct("until", "slot")).alias("holder"))
    preceding_window = (
        Window.partitionBy(*NUMBER_KEY)
        .orderBy(RANGE_BUCKET_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        referenced_numbers.join(holders, [*NUMBER_KEY, RANGE_BUCKET_COL], "left")
        .withColumn("holder", F.last("holder", ignorenulls=True).over(preceding_window))
        .filter(F.col(RANGE_BUCKET_COL) <= F.col("holder.until"))
        .select(*NUMBER_KEY, RANGE_BUCKET_COL, "holder.slot", F.lit(FIT).alias("kind"))
    )


def _get_existing_holders(
    referenced_numbers: DataFrame, overwrites: DataFrame, existing_seals: DataFrame
) -> DataFrame:
    """Return each existing seal in the slice that renumbers it.

    Seals that keep their number beyond a slice are represented there by one placeholder per number.
    """
    first_overwrites = overwrites.groupBy(*SLOT_KEY).agg(
        F.min(RANGE_BUCKET_COL).alias(RANGE_BUCKET_COL)
    )
    seal_expiry = skew_join(existing_seals, first_overwrites, SLOT_KEY, "left")
    number_expiry = (
        seal_expiry.fillna({RANGE_BUCKET_COL: _MAX_SEQUENCE})
        .groupBy(*NUMBER_KEY)
        .agg(F.max(RANGE_BUCKET_COL).alias("until"))
    )
    placeholders = skew_join(
        referenced_numbers,
        number_expiry,
        NUMBER_KEY,
        "semi",
        F.col(RANGE_BUCKET_COL) < F.col("until"),
    )
    holders = seal_expiry.dropna(subset=RANGE_BUCKET_COL).unionByName(
        placeholders, allowMissingColumns=True
    )
    return holders.withColumn("kind", F.lit(FILED))
