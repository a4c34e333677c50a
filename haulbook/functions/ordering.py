"""String sort keys that define the processing order of tickets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulbook.config import DIRECT, LoadConfig

# (start, length) of each GUID substring, most significant first: the fifth group, the fourth,
# then the bytes of the third, second and first groups in reverse order.
_GUID_SLICES = (
    (25, 12),
    (20, 4),
    (17, 2),
    (15, 2),
    (12, 2),
    (10, 2),
    (7, 2),
    (5, 2),
    (3, 2),
    (1, 2),
)


def record_sort_key(record_id: Column | str) -> Column:
    """Build a key that sorts lowercase GUIDs in the same order as the accounting database."""
    return F.concat(
        *[F.substring(record_id, start, length) for start, length in _GUID_SLICES]
    )


def processing_sort_key(config: LoadConfig) -> Column:
    """Build a load-wide sort key: route, then ticket time if configured, then record order.

    Tickets with greater keys are processed later, so last-write-wins is a plain ``max`` that
    Spark can pre-aggregate. The space separator sorts before every digit and before the
    decimal point, which puts tickets with a null timestamp first.
    """
    parts = [F.when(F.col("route") == DIRECT, "1").otherwise("2")]
    if config.corrections.order_by_ticket_time:
        parts.append(F.coalesce(F.col("ticket_ts").cast("string"), F.lit("")))
    return F.concat_ws(" ", *parts, record_sort_key("record_id"))
