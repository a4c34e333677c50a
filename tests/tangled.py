"""Fuzzed tables with low-cardinality columns, so edge cases that are rare in real data occur often.

All data is synthetic, including the deliberately malformed numbers.
"""

from __future__ import annotations

import random
import uuid
from datetime import date, datetime, timedelta

from haulbook.sources.schemas import DECIMAL_FIELDS, GAUGE_FIELDS, SCHEMAS

_NULL_FRACTION = 0.04

_TANK_NUMBERS = ["7", "007", "A1", "a1 ", "É9", "000", "0", "", "001", "55", "56", None]
_SUBMITTED_TANK_NUMBERS = [
    *_TANK_NUMBERS,
    "07",
    "7 ",
    "é9",
    "000 ",
    " ",
    "1",
    "2 ",
    " 7",
    "x",
    "X",
    "Y",
    "Z",
]
_MISTYPED_NUMBERS = ["5", "65", "a11", "xyz", "é", "unknown"]
_LEASES = ["L1", "l1 ", "L2", "L02", ""]
_TICKET_NUMBERS = ["T1", "t1 ", "T2", "T3", "01", "1", "", " "]
_SEAL_NUMBERS = [f"S{n}" for n in range(25)] + ["s1 ", "s2", "0", "0", "", " "]
_MALFORMED_NUMBERS = [
    "NaN",
    "1,5",
    "5d",
    "1e999",
    "Infinity",
    "0x1F",
    "８",
    "7\n",
    "\t7",
    ".",
    "-",
    "1 2",
]
_DAYS = [date(2024, 4, 28) + timedelta(days) for days in (*range(8), 20, 33)]
_TIMES = [timedelta(hours=hours) for hours in (0, 2, 4, 6.99, 7, 9, 23.5)]


class _RandomDataGenerator(random.Random):
    def row(self, table: str, **choices) -> dict:
        """Generate a row from per-column choices or per-type defaults, with occasional nulls."""
        defaults_by_type = {
            "int": range(4),
            "bigint": (0, 16, 223),
            "double": (0.0, 0.25, 40.5, 41.0, 42.0),
            "date": _DAYS,
            "string": ("00:00", "x"),
            "timestamp_ntz": (self.moment(),),
        }
        return {
            column: (
                self.choice(choices.get(column, defaults_by_type[dtype]))
                if self.random() > _NULL_FRACTION
                else None
            )
            for column, dtype in SCHEMAS[table].items()
        }

    def moment(self) -> datetime:
        return datetime.fromordinal(self.choice(_DAYS).toordinal()) + self.choice(
            _TIMES
        )

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 8)


def _generate_inbox(rng: _RandomDataGenerator) -> list[dict]:
    def generate_ticket() -> dict:
        open_ts = rng.moment()
        row = rng.row(
            "inbox",
            **dict.fromkeys(GAUGE_FIELDS, ("0", "1", "2", " 3 ", "4", "4", "+8", "")),
            **dict.fromkeys(
                DECIMAL_FIELDS, ("90", "100.", "1.1e2", " .5", "120", "0", "", "-5")
            ),
            ticket_type=(1, 1, 1, 2, 2, 2, 3, 4),
            ticket_number=_TICKET_NUMBERS,
            submitter=(
                "Dunmarrow",
                "QUILLBRACK ",
                "tessivane",
                " Dunmarrow",
                "Ñandú",
                "",
            ),
            tank_number=3 * _SUBMITTED_TANK_NUMBERS
            + _MISTYPED_NUMBERS
            + 12 * ["7", "X"],
            lease_number=_LEASES,
            open_ts=(open_ts,),
            close_ts=[open_ts + timedelta(hours=hours) for hours in (-1, 0, 1, 2, 5)],
            seal_off=_SEAL_NUMBERS,
            seal_on=_SEAL_NUMBERS,
            seal_location=(
                '"Drain"',
                "drain ",
                'Ha"tch',
                "Válvula",
                "Valvula",
                "Spare",
                "",
            ),
        )
        if rng.random() < 0.06:
            row[rng.choice(DECIMAL_FIELDS + GAUGE_FIELDS)] = rng.choice(
                _MALFORMED_NUMBERS
            )
        if rng.random() < 0.04:
            row[rng.choice(GAUGE_FIELDS)] = rng.choice(
                ["3.0", "2147483647", "2147483648"]
            )
        return row

    def generate_metadata() -> dict:
        return {
            "record_id": str(uuid.UUID(int=rng.getrandbits(128) & ~0xFFFF_FFFF_FFFE)),
            "record_status": rng.choice([0, 0, 0, 0, 0, 0, 1, 1, 1, 9, None]),
            "received_ts": rng.moment() if rng.random() > _NULL_FRACTION else None,
        }

    return [
        row | generate_metadata()
        for row in rng.with_repeats([generate_ticket() for _ in range(900)])
    ]


def generate_fuzzed_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all eight tables. The only guarantee is that primary keys are unique and non-null."""
    rng = _RandomDataGenerator(seed)
    tank_ids = list(range(1, len(_TANK_NUMBERS) + 1))
    tank_id_choices = [*tank_ids, 1, 1, 2, 3, 99]
    levels = (0.0, 12.0, 20.25, 30.0, 48.0, 200.0)

    def generate_table(name: str, num_rows: int, **choices) -> list[dict]:
        return rng.with_repeats([rng.row(name, **choices) for _ in range(num_rows)])

    return {
        "inbox": _generate_inbox(rng),
        "tanks": [
            rng.row("tanks", product_code=(2, 2, 2, 2, 1), state_id=(30, 42))
            | {"tank_id": tank_id, "hauler_tank_number": number}
            | ({"product_code": 2} if tank_id < 4 else {})
            for tank_id, number in zip(tank_ids, _TANK_NUMBERS)
        ],
        "crosswalk": generate_table(
            "crosswalk",
            30,
            lease_number=_LEASES,
            external_id=("X", "0x", "x ", "Y", "7", "55", "", "Z"),
            kind=("Tank", "Tank", "TANK ", "Meter"),
            tank_id=tank_id_choices,
        ),
        "seal_types": generate_table(
            "seal_types",
            8,
            description=("Drain", "DRAIN ", "Hatch", "VÁLVULA", "Spare"),
        ),
        "run_tickets": generate_table(
            "run_tickets",
            160,
            tank_id=tank_id_choices,
            ticket_number=_TICKET_NUMBERS,
            product_code=(2, 2, 2, 1),
            gross_barrels=(91.0, 101.0, 20.0, 0.0),
            net_barrels=(90.0, 100.0, 110.0, 0.0, -5.0),
            open_total_inches=levels[2:],
            close_total_inches=levels[:4],
            converted_gravity=(40.0, 40.0, 40.25, 40.5, 41.0, 12.0),
            delete_flag=(2, 2, 2, 0, 1),
        ),
        "tank_daily": [
            rng.row(
                "tank_daily",
                data_source_code=(0, 15, 17, 19, 2),
                top_total_inches=levels,
            )
            | {"tank_id": tank_id, "record_date": day}
            for tank_id in [*tank_ids, 99]
            for day in rng.sample(_DAYS, 8)
        ],
        "seals": generate_table(
            "seals",
            200,
            object_id=tank_id_choices,
            object_type=(3, 3, 3, 3, 1),
            seal_number=_SEAL_NUMBERS,
            seal_number_removed=_SEAL_NUMBERS,
            on_flag=(1, 2),
            ticket_number_on=_TICKET_NUMBERS,
        ),
        "strapping": [
            rng.row("strapping", barrels=(2 * inches, 2.5 * inches, 7.0))
            | {"tank_id": tank_id, "effective_date": effective_date, "inches": inches}
            for tank_id in tank_ids[:-2]
            for effective_date in rng.sample(
                [date(2020, 1, 1), _DAYS[0], _DAYS[3], date(2030, 1, 1)], 2
            )
            for inches in rng.sample([0.0, 12.0, 13.5, 30.0, 50.0, 120.0], 4)
        ],
    }
