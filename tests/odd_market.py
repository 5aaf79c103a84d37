"""A small, deliberately dirty market dataset. All names and corrupted lines are synthetic."""

from __future__ import annotations

import csv
import io
import random
from datetime import datetime, timedelta
from decimal import Decimal

from leafleague.sources.schemas import CELL_COLUMNS, SALE_COLUMNS
from tests.support import Record, lot, make_request, segment

GARDENS = [
    *["HOT"] * 8,
    *(f"GARDEN {number}" for number in range(8)),
    "Grand Total",
    "",
    " hot ",
    'UPPER, "NEW" DIVISION',
    "TWO\r\nLINES",
    "C\u00d4TE",
    "\U0001f343 LEAF",
    "\uff28\uff2f\uff34",
    "LONG " * 300,
    None,
]
CELLS = [
    "12,345.6",
    "0.0",
    "-0",
    "",
    None,
    "-70.0",
    "1 000 kg",
    "inf",
    "1.2.3",
    ".5",
    "\u0967\u0968",
    "7\n",
]

SEGMENTS = [
    segment(
        4,
        "EVERYONE",
        areas=["AS", "DO", "AS", None],
        est_blfs=["EST", "BLF"],
        cutoff=Decimal(0),
    ),
    segment(1, "AS EST"),
    segment(2, "NOBODY", areas=["ZZ"]),
    segment(
        3,
        "DO/BLF",
        areas=["DO"],
        est_blfs=["BLF"],
        cutoff=Decimal("0.001"),
        cutoff_label="0",
    ),
    segment(7, "AS ORTH", categories=["ORTHODOX"], cutoff=Decimal(-5000), width_pad=7),
]
REQUESTS = [
    make_request(1, "twice", to_week=65, areas=["AS", "DO", "DO", None]),
    make_request(2, "twice", from_week=53, to_week=53, cutoff=Decimal(0)),
    make_request(3, None, cutoff=None),
    make_request(4, "reversed", from_week=48, to_week=6),
    make_request(5, "a/b: c", cur_season=2026, prev_season=2025, from_week=21),
    make_request(6, "no lists", areas=[], centres=None),
    make_request(7, "against itself", prev_season=2025, from_week=22, to_week=22),
    make_request(8, "odd sales", from_week=0, to_week=99, centres=["KOL", "kol"]),
]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[Record]]:
    """Generate all input tables with nulls, duplicates, ties, reversals and skewed keys."""
    rng = random.Random(seed)
    transactions = [_make_edge_case_lot(rng, lot_id) for lot_id in range(1500)]
    for original in [*rng.sample(transactions, 60), *[transactions[0]] * 300]:
        delay = timedelta(days=rng.choice([0, 0, 3, 200]))
        transactions.append({**original, "loaded_at": original["loaded_at"] + delay})
    transactions += [_make_edge_case_lot(rng, lot_id) for lot_id in range(20)]
    transactions += [
        lot("REVERSED", 20000, 500),
        lot("REVERSED", -20000, 100, loaded_at=datetime(2025, 4, 9)),
        lot("SPECK", "0.004", 900),
        lot("GONE", 30000, 900000, season=2024),
        lot("NEWCOMER", 30000, 900000, loaded_at=datetime(2025, 5, 26)),
    ]
    return {
        "sale_transactions": transactions,
        "lot_amendments": _make_amendments(rng, transactions),
        "sale_export_lines": _make_export_lines(rng, transactions[:300]),
        "saved_sheets": [
            {
                "sheet_id": sheet_id,
                "pack_id": rng.choice([1, 1, 2, sheet_id]),
                "list_pos": rng.randrange(4),
                "sheet_name": rng.choice(["AS EST", "AS EST_copy", "as est", ""]),
                "width_pad": rng.randrange(8),
            }
            for sheet_id in range(20)
        ],
        "saved_sheet_rows": [
            {
                "sheet_id": rng.choice([3, rng.randrange(5, 25)]),
                "row_no": 3 * row_no,
                **{column: rng.choice(CELLS) for column in CELL_COLUMNS},
                "cell_a": rng.choice(GARDENS),
            }
            for row_no in range(200)
        ],
        "report_segments": SEGMENTS,
        "report_requests": REQUESTS,
    }


def _make_edge_case_lot(rng: random.Random, lot_id: int) -> Record:
    def sample_value(typical: list, edge_cases: list):
        return rng.choice(typical if rng.random() < 0.93 else [*edge_cases, None])

    weight = sample_value(
        [500, 1000, 2500, 5000, Decimal("333.333")], [0, -2500, Decimal("0.004")]
    )
    price = sample_value([100, 150, 200, 250], [0, -100, 2000, 9])
    value = price and round(Decimal(weight or 1) * price, 2)
    # These timestamps span a daylight saving time transition in the session time zone.
    sold_at = datetime(2025, 3, 9) + timedelta(minutes=30 * rng.randrange(10))
    row = lot(
        rng.choice(GARDENS),
        weight,
        value,
        sample_value([2023, 2024, 2024, 2025, 2025], [2026]),
    )
    return row | {
        "lot_id": lot_id,
        "fin_year": sample_value(
            [row["fin_year"]], ["FY24-25", "", "2024/25", "2022-23"]
        ),
        "sale_no": sample_value([14, 15, 17, 19, 21, 22, 1, 53], [0, 13, 52, 99]),
        "centre": sample_value(["KOL", "KOL", "GUW", "SIL"], ["kol", "KOL "]),
        "area": sample_value(["AS", "AS", "DO", "CA"], ["as", "\tAS"]),
        "category": sample_value(["CTC", "CTC", "ORTHODOX"], [""]),
        "est_blf": sample_value(["EST", "EST", "BLF"], []),
        "grade_mdm": sample_value(["BP", "OF"], ["PD"]),
        "buyer_mdm": sample_value(["HOT", "HOT", "B1", "B2", "B3", "B4"], [""]),
        "buyer_group": sample_value([None, "BG"], []),
        "broker_code": sample_value(["X", "Y"], []),
        "seller_group": sample_value(
            [None], ["", *(f"OWNER {number}" for number in range(90))]
        ),
        "sold_at": sample_value([sold_at], []),
        "loaded_at": sold_at + timedelta(hours=rng.choice([1, 24, 25, 700, 3000])),
    }


def _make_amendments(rng: random.Random, transactions: list[Record]) -> list[Record]:
    amendments = []
    for amendment_id in rng.sample(range(1000), 300):
        target_lot = rng.choice(transactions[:200])
        offset_hours = rng.choice([-25, -24, 0, 0, 14 * 24, 14 * 24 + 1])
        amendments.append(
            {
                **_make_edge_case_lot(
                    rng, rng.choice([target_lot["lot_id"]] * 9 + [-amendment_id])
                ),
                "amendment_id": amendment_id,
                "change_kind": rng.choice(
                    ["upsert", "upsert", "cancel", "UPSERT", None]
                ),
                "amended_at": target_lot["loaded_at"] + timedelta(hours=offset_hours),
            }
        )
    return amendments + amendments[:30]


def _make_export_lines(rng: random.Random, lots: list[Record]) -> list[Record]:
    corruptions = [
        *[str] * 6,
        lambda line: None,
        lambda line: "",
        lambda line: ",".join(SALE_COLUMNS),
        lambda line: line[: len(line) // 2],
        lambda line: f'"{line}',
        lambda line: f"{line},",
        lambda line: f"{line} kg",
        lambda line: f" {line}",
    ]
    lines = []
    for line_id, row in enumerate(lots):
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting).writerow(
            row.get(name) for name in SALE_COLUMNS
        )
        raw_line = rng.choice(corruptions)(buffer.getvalue().removesuffix("\r\n"))
        lines.append(
            {
                "line_id": line_id,
                "file_name": f"{line_id % 3}.csv",
                "raw_line": raw_line,
            }
        )
    return lines
