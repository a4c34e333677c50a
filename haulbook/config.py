"""Load configuration: routes to run, site-specific business rules, and opt-in corrections."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from haulbook import codes

DIRECT = "direct"
MAPPED = "mapped"

# Default as-of time that the named queries use for audit timestamps and row ages. It is fixed to
# keep their results reproducible. The load jobs have no default run time.
AS_OF = datetime(2024, 6, 1, 12)


@dataclass(frozen=True)
class Corrections:
    """Fixes for four legacy booking rules. Each is opt-in because it changes booked figures.

    Attributes:
        order_by_ticket_time: Use ticket time instead of record id to determine the latest ticket.
        volume_on_record_date: Use the runs from a daily row's own date, even in same-day states.
        ignore_match_count: Do not multiply runs by the number of equivalent crosswalk rows.
        true_gauge_fractions: Always divide by the gauge's denominator instead of assuming 4.
    """

    order_by_ticket_time: bool = False
    volume_on_record_date: bool = False
    ignore_match_count: bool = False
    true_gauge_fractions: bool = False


@dataclass(frozen=True)
class LoadConfig:
    """Settings for a load. The tables and run time are supplied separately.

    Attributes:
        routes: Passes to run. With both, the crosswalk pass only gets the remaining tickets.
        received_before: Leave tickets pending unless they arrived before this time.
        strict: Abort without writing anything if the dry run finds a problem.
        corrections: Opt-in fixes to the booking rules.
        case_sensitive: Make all string comparisons case-sensitive, as in some databases.
        skipped_ticket_types: Ticket types that are never loaded.
        placeholder_tank_numbers: Raw tank numbers that do not identify a real tank.
        submitter_haulers: Fallback hauler id by submitting firm, for tanks with no hauler.
        same_day_states: States whose crosswalk tickets are booked on the day of the haul.
        month_start_hour: Hour on the 1st at which the previous accounting month ends.
        match_band_days: Date tolerance when matching a resubmitted ticket to its ledger row.
        purchaser_id: Purchaser id set on every booked haul.
        user_id: User id written to the audit columns.
        default_seal_type: Seal type for locations that have no code.
        new_delete_flag: Delete flag for inserted ledger rows; must not be ``codes.VOIDED``.
        new_on_flag: On flag for inserted seals.
    """

    routes: tuple[str, ...] = (DIRECT, MAPPED)
    received_before: datetime | None = None
    strict: bool = False
    corrections: Corrections = Corrections()
    case_sensitive: bool = False
    skipped_ticket_types: tuple[int, ...] = (4,)
    placeholder_tank_numbers: tuple[str, ...] = ("1", "2", "3")
    submitter_haulers: tuple[tuple[str, int], ...] = (
        ("Dunmarrow", 1003),
        ("Quillbrack", 173),
        ("Tessivane", 93),
    )
    same_day_states: tuple[int, ...] = (30,)
    month_start_hour: int = 7
    match_band_days: int = 2
    purchaser_id: int = 223
    user_id: int = 16
    default_seal_type: int = 50
    new_delete_flag: int = 2
    new_on_flag: int = codes.SEAL_ON

    def __post_init__(self) -> None:
        if self.routes not in ((DIRECT,), (MAPPED,), (DIRECT, MAPPED)):
            raise ValueError(
                f"routes must be direct, mapped or both in that order: {self.routes}"
            )
        if self.match_band_days < 0:
            raise ValueError(
                f"match_band_days must not be negative: {self.match_band_days}"
            )
        if self.new_delete_flag == codes.VOIDED:
            raise ValueError("new_delete_flag would void every inserted row")


STANDARD_CONFIG = LoadConfig()
DIRECT_ONLY_CONFIG = LoadConfig(routes=(DIRECT,))
MAPPED_ONLY_CONFIG = LoadConfig(routes=(MAPPED,))
CORRECTED_CONFIG = LoadConfig(
    corrections=Corrections(
        order_by_ticket_time=True,
        volume_on_record_date=True,
        ignore_match_count=True,
        true_gauge_fractions=True,
    )
)
