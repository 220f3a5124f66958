"""Generate small input tables with a high share of edge cases. All data is synthetic."""

import math
import random
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from marketloom.etl.watchlist import CORE_INSTRUMENTS
from marketloom.series import MACRO_SERIES, QUOTED_SERIES
from marketloom.sources.folder import INPUT_SCHEMAS

DATE_RANGES = (
    (date(1999, 11, 15), 480),
    (date(2020, 10, 1), 240),
    (date(2024, 5, 1), 248),
)
DAYS = [
    day
    for start, length in DATE_RANGES
    for day in (start + timedelta(offset) for offset in range(length))
    if day.weekday() < 5 or day.day == 1
]
STORED_DAYS = [day for day in DAYS if day < date(2024, 12, 1)]
INSTRUMENTS = (
    *CORE_INSTRUMENTS,
    ("FLAT", "Never moves", "precious_metal"),
    ("TWIN", "Twice gold", "precious_metal"),
    ("STEPS", "Gains exactly 5%", "currency"),
    ("A&B <é>", None, None),
    ("lower", 'Quote " and, comma', "unknown"),
    ("LOUD", "🥇" * 101, "Precious_Metal"),
)
SYMBOLS = [symbol for symbol, _, _ in INSTRUMENTS]
EDGE_CASE_SYMBOLS = [
    None,
    "",
    " ",
    "gc=f",
    " GC=F ",
    "\tGLD\r\n",
    "NEW",
    "FUND",
    "X" * 21,
    "line\nbreak",
    'a "b", c',
]
EDGE_CASE_DOUBLES = [None, math.nan, math.inf, -math.inf, 0.0, -5.0, 0.5]
EDGE_CASE_DATE_STRINGS = [
    None,
    "",
    "2024-02-30",
    "2024-7-1",
    "12/05/2024",
    " 2024-12-05 ",
    "2024-12-05T10:00",
    "٢٠٢٤-١٢-٠٥",
]
EDGE_CASE_PRICE_STRINGS = [
    None,
    "",
    "NaN",
    "inf",
    "1,200.5",
    ".5",
    "5.",
    " 7 ",
    "+1e2",
    "-0.00005",
    "1e11",
    "1e999",
    "1d",
]


def write_input_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Return the rows of all ten input tables in random order, keyed by table name."""
    rng = RandomSampler(seed)
    tables = {
        "assets": [
            (_get_asset_id(instrument[0]), *instrument, "feed")
            for instrument in INSTRUMENTS
        ],
        "watchlist": _generate_watchlist(),
        "house_panel": _generate_panel(rng, STORED_DAYS),
        "desk_panels": _generate_desk_panels(rng),
        "daily_prices": _generate_daily_prices(rng),
        "quote_feed": _generate_quote_feed(rng),
        "macro_feed": _generate_macro_feed(rng),
        "staged_prices": _generate_staged_prices(rng),
        "market_events": _generate_market_events(rng),
        "period_requests": _generate_period_requests(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


class RandomSampler(random.Random):
    """Seeded random number generator with helpers for sampling test data."""

    def mostly(
        self, default: object, edge_cases: Sequence, edge_case_rate: float = 0.03
    ) -> object:
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def walk(self, steps: int) -> list[float]:
        prices = [self.uniform(15, 35)]
        while len(prices) < steps:
            prices.append(prices[-1] * self.gauss(1.001, 0.03))
        return [round(price, 2) for price in prices]

    def numbered(self, rows: Sequence[tuple], copies: float = 0.0) -> list[tuple]:
        """Shuffle the rows, prepend sequential IDs, and duplicate the fraction given by ``copies``."""
        rows_with_ids = [
            (row_id, *row)
            for row_id, row in enumerate(self.sample(rows, len(rows)), start=-3)
        ]
        return rows_with_ids + self.sample(
            rows_with_ids, int(len(rows_with_ids) * copies)
        )

    def times(self) -> range:
        """Return a range over the records to emit for one date: usually one, occasionally zero, two or three."""
        return range(self.mostly(1, [0, 2, 3], 0.06))


def _get_asset_id(symbol: str) -> int:
    return SYMBOLS.index(symbol) * 3 - 3


def _generate_watchlist() -> list[tuple]:
    tracked = {"GLD": "GC=F", "IAU": "IAU"}
    proxies = {
        "BZ=F": "CL=F",
        "CL=F": "HG=F",
        "HG=F": "BZ=F",
        "SI=F": "SI=F",
        "PL=F": "NEW",
        "PA=F": "NOWHERE",
    }
    entries = [
        (*instrument, "feed", tracked.get(instrument[0]), proxies.get(instrument[0]))
        for instrument in INSTRUMENTS
    ]
    entries += [
        ("FUND", "n" * 150, "etf", None, None, "PL=F"),
        ("SILENT", None, "etf", "s" * 60, "GC=F", "FUND"),
    ]
    entries += [
        (symbol, "Listed late", "currency", None, "GC=F", "GC=F")
        for symbol in [*EDGE_CASE_SYMBOLS, "GLD"]
    ]
    return [(2 * i - 5, *entry) for i, entry in enumerate(entries)]


def _generate_panel(rng: RandomSampler, days: Sequence[date]) -> list[tuple]:
    quoted = [
        [rng.mostly(price, EDGE_CASE_DOUBLES, 0.02) for price in rng.walk(len(days))]
        for _ in QUOTED_SERIES
    ]
    macro = [
        [_generate_macro_value(rng, code) if day.day == 1 else None for day in days]
        for code in MACRO_SERIES
    ]
    return list(zip(days, *quoted, *macro, strict=True))


def _generate_macro_value(rng: RandomSampler, code: str | None) -> float | None:
    value = rng.randint(100, 106) if code == "CPIAUCSL" else rng.randint(1, 10) / 2
    return rng.mostly(float(value), [*EDGE_CASE_DOUBLES, 1e7], 0.08)


def _generate_desk_panels(rng: RandomSampler) -> list[tuple]:
    days_by_desk = {-1: DAYS, 0: DAYS[:270], 2: DAYS[400:], 3: DAYS[50:51]}
    rows = [
        (desk_id, *row)
        for desk_id, days in days_by_desk.items()
        for row in _generate_panel(rng, days)
    ]
    return rows + [(4, day, *[None] * 22) for day in DAYS[:3]]


def _generate_daily_prices(rng: RandomSampler) -> list[tuple]:
    num_days = len(STORED_DAYS)
    closes_by_symbol = {
        symbol: rng.walk(num_days) for symbol in SYMBOLS[:7] + SYMBOLS[18:]
    }
    closes_by_symbol["FLAT"] = [7.0] * num_days
    closes_by_symbol["TWIN"] = [2 * price for price in closes_by_symbol["GC=F"]]
    closes_by_symbol["STEPS"] = [100.0 + 5 * (i // 21 % 2) for i in range(num_days)]
    rows = [(1000, day, Decimal(day.day)) for day in STORED_DAYS[::2]] + [
        (21, date(1900, 1, 1), Decimal(1))
    ]
    for symbol, closes in closes_by_symbol.items():
        for day, close in zip(STORED_DAYS, closes, strict=True):
            for _ in rng.times():
                close_price = rng.mostly(
                    Decimal(f"{close:.2f}"), [None, Decimal(0), Decimal(-5)], 0.02
                )
                rows.append((_get_asset_id(symbol), day, close_price))
    return rng.numbered(
        [
            (*row, rng.mostly(None, [Decimal(1)]), None, None, rng.mostly(None, [9]))
            for row in rows
        ]
    )


def _generate_quote_feed(rng: RandomSampler) -> list[tuple]:
    rows = []
    for symbol in [*SYMBOLS[:3], *SYMBOLS[10:16], "FUND"]:
        for day, price in zip(
            DAYS,
            [0.1] * len(DAYS) if symbol == "FLAT" else rng.walk(len(DAYS)),
            strict=True,
        ):
            for _ in rng.times():
                bar_time = f"{day}{rng.choice(['', ' 23:30:00-11:00', 'T00:00:00+14:00', 'junk'])}"
                open_high_low = [
                    rng.mostly(price + delta, [*EDGE_CASE_DOUBLES, 1e12], 0.1)
                    for delta in (0, 1, -1)
                ]
                fetched_at = datetime.combine(day, time(), UTC) + timedelta(
                    hours=rng.mostly(22, [-5, 24, 5000], 0.1)
                )
                keys = rng.mostly(symbol, EDGE_CASE_SYMBOLS, 0.01), rng.mostly(
                    bar_time, EDGE_CASE_DATE_STRINGS, 0.01
                )
                close = rng.mostly(price, [*EDGE_CASE_DOUBLES, price + 1], 0.02)
                rows.append(
                    (
                        *keys,
                        *open_high_low,
                        close,
                        rng.mostly(100, [None, -1]),
                        fetched_at,
                        None,
                    )
                )
    return rng.numbered(rows, copies=0.05)


def _generate_macro_feed(rng: RandomSampler) -> list[tuple]:
    rows = [("VOID", date(2000, 5, 7), None, None)]
    for code in [*list(MACRO_SERIES)[:-1], "GC=F", " DGS10", "", None, "STILL"]:
        for day in DAYS if code == "DGS10" else [day for day in DAYS if day.day == 1]:
            for _ in rng.times():
                release_date = rng.mostly(
                    day + timedelta(rng.choice([-40, 0, 3, 45, 400])), [None]
                )
                rows.append(
                    (
                        code,
                        rng.mostly(day, [None]),
                        1.0 if code == "STILL" else _generate_macro_value(rng, code),
                        release_date,
                    )
                )
    return rng.numbered(rows, copies=0.05)


def _generate_staged_prices(rng: RandomSampler) -> list[tuple]:
    def make_row(batch_id: int) -> tuple:
        day = rng.mostly(
            date(2024, 11, 28) + timedelta(batch_id + rng.randint(0, 3)), DAYS, 0.1
        )
        symbol = rng.mostly(rng.choice(SYMBOLS), EDGE_CASE_SYMBOLS, 0.15)
        price = rng.mostly(f"{rng.uniform(1, 50):.5f}", EDGE_CASE_PRICE_STRINGS, 0.2)
        return (
            batch_id,
            rng.mostly(str(day), EDGE_CASE_DATE_STRINGS, 0.1),
            symbol,
            price,
        )

    rows = [make_row(batch_id) for batch_id in (0, 1, 2, 5, 6, 9) for _ in range(120)]
    return rng.numbered(
        [
            *rows,
            (3, None, None, None),
            (4, "2030-01-01", "UNLISTED", "1"),
            (7, "0001-01-01", "GLD", "1"),
        ]
    )


def _generate_market_events(rng: RandomSampler) -> list[tuple]:
    def make_event() -> tuple:
        start = rng.choice(DAYS)
        end = rng.mostly(
            start + timedelta(rng.choice([-3, 0, 1, 30, 200])), [None], 0.2
        )
        event_type = rng.choice(
            ["crisis", " Crisis ", "CRISIS", "crisis\t", "policy", None]
        )
        name = rng.choice(["Fish & <chips>", None, "Same name", "é" * 201])
        return (
            start,
            end,
            event_type,
            name,
            None,
            rng.choice(["positive", " Negative", "neutral", "", None]),
        )

    events = [make_event() for _ in range(30)]
    events += [
        (date.min, date.max, "policy", "Always", None, None),
        (date(2030, 1, 1), None, "crisis", "Soon", None, None),
    ]
    return rng.numbered(events + events[:3])


def _generate_period_requests(rng: RandomSampler) -> list[tuple]:
    def sample_bound() -> date | None:
        return rng.mostly(
            rng.choice(DAYS) + timedelta(rng.randint(0, 2)),
            [None, date.min, date.max],
            0.15,
        )

    return rng.numbered(
        [
            (
                rng.choice(SYMBOLS + EDGE_CASE_SYMBOLS[:5]),
                sample_bound(),
                sample_bound(),
            )
            for _ in range(400)
        ],
        copies=0.1,
    )
