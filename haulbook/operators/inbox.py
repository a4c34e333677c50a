"""Read, parse, quarantine and acknowledge the tickets that haulers submit."""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook import codes
from haulbook.distributed.sieve import BloomFilter
from haulbook.functions.dates import month_start, timestamp_ntz_literal
from haulbook.functions.numbers import (
    are_integers,
    is_decimal,
    parse_decimal,
    parse_integer,
    to_number,
)
from haulbook.sources.schemas import DECIMAL_FIELDS, GAUGE_FIELDS
from haulbook.sources.scratch import materialize


def scan_pending(
    inbox: DataFrame, received_before: datetime | None = None
) -> DataFrame:
    """Return pending tickets, optionally only those received before a cutoff."""
    pending = inbox.filter(F.col("record_status") == codes.PENDING)
    if received_before is None:
        return pending
    return pending.filter(F.col("received_ts") < timestamp_ntz_literal(received_before))


def is_well_formed() -> Column:
    """Return whether every populated numeric field of a raw ticket can be parsed. Never null."""
    return reduce(and_, map(is_decimal, DECIMAL_FIELDS), are_integers(*GAUGE_FIELDS))


def _with_parsed_columns(
    tickets: DataFrame, parsed_cols: dict[str, Column]
) -> DataFrame:
    return tickets.withColumns(
        {
            **parsed_cols,
            "ticket_date": F.to_date("ticket_ts"),
            "open_date": F.to_date("open_ts"),
            "close_date": F.to_date("close_ts"),
            "open_odometer": F.col("open_meter"),
            "close_odometer": F.col("close_meter"),
        }
    )


def cast_ticket_fields(tickets: DataFrame) -> DataFrame:
    """Cast numeric fields and add dates, odometers and ``well_formed``. Bad values never raise."""
    decimals = {field: parse_decimal(field) for field in DECIMAL_FIELDS}
    gauges = {field: parse_integer(field) for field in GAUGE_FIELDS}
    return _with_parsed_columns(
        tickets, {**decimals, **gauges, "well_formed": is_well_formed()}
    )


def filter_well_formed_tickets(tickets: DataFrame) -> DataFrame:
    """Return the well-formed rows of ``cast_ticket_fields``, validating each field only once.

    Casting the gauges with ``transform`` ends whole-stage codegen for the scan here. Fused with the
    downstream joins, the code would be too large for the JVM to compile, and several times slower.
    """
    gauges = F.transform(F.array(*GAUGE_FIELDS), lambda text: to_number(text, "int"))
    valid_tickets = tickets.filter(is_well_formed()).withColumn("_gauges", gauges)
    parsed_cols = {field: to_number(F.col(field), "double") for field in DECIMAL_FIELDS}
    parsed_cols |= {
        field: F.get("_gauges", index) for index, field in enumerate(GAUGE_FIELDS)
    }
    return _with_parsed_columns(valid_tickets, parsed_cols).drop("_gauges")


def malformed_tickets(tickets: DataFrame) -> DataFrame:
    """Return the tickets with an unparseable numeric field, exactly as submitted."""
    return tickets.filter(~is_well_formed())


def find_malformed_values(tickets: DataFrame) -> DataFrame:
    """Return one row per unparseable field in raw tickets, so haulers can be asked to resubmit."""
    checks = {field: is_decimal(field) for field in DECIMAL_FIELDS}
    checks |= {field: are_integers(field) for field in GAUGE_FIELDS}
    invalid_values = F.array(
        *[F.when(~check, F.col(field)) for field, check in checks.items()]
    )
    values_by_field = F.map_from_arrays(F.lit(list(checks)), invalid_values)
    malformed = F.map_filter(values_by_field, lambda _, text: F.isnotnull(text))
    return tickets.withColumn("_malformed", malformed).select(
        "record_id",
        F.explode("_malformed").alias("field", "raw_value"),
        "submitter",
        "ticket_number",
        F.size("_malformed").alias("bad_fields"),
    )


def split_inbox(inbox: DataFrame, staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split pending tickets into those in this batch and those deferred to a later pass or run."""
    pending = scan_pending(inbox)
    staged_ids = staged.select("record_id")
    return pending.join(staged_ids, "record_id", "semi"), pending.join(
        staged_ids, "record_id", "anti"
    )


def mark_processed(inbox: DataFrame, staged: DataFrame) -> DataFrame:
    """Mark every staged ticket as processed, even if it changed nothing.

    Deferred tickets are identified by ID alone. They are the smaller set, so a Bloom filter on
    their IDs prunes the rows that go through the join.
    """
    is_pending = F.col("record_status").eqNullSafe(codes.PENDING)
    _, deferred = split_inbox(inbox, staged)
    deferred = materialize(deferred.select("record_id").distinct(), "left-pending")
    flags = deferred.withColumn("_left", F.lit(True))
    pending = BloomFilter(deferred).join(
        scan_pending(inbox), flags, ["record_id"], "left", nulls_match=True
    )
    status = F.when(F.col("_left"), codes.PENDING).otherwise(codes.PROCESSED)
    updated = pending.withColumn("record_status", status).drop("_left")
    return inbox.filter(~is_pending).unionByName(updated)


def reopen_month(inbox: DataFrame, month: date) -> DataFrame:
    """Reset processed tickets to pending if they were hauled in the month of the given date."""
    status = F.col("record_status")
    in_month = month_start(F.to_date("ticket_ts")) == F.lit(month.replace(day=1))
    reopened = F.when((status == codes.PROCESSED) & in_month, codes.PENDING)
    return inbox.withColumn("record_status", reopened.otherwise(status))
