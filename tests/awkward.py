"""Synthetic edge-case feeds with nulls, ties, duplicates, skewed keys and malformed lines.

Values are drawn from low-cardinality domains to force collisions. Timestamps cluster around the
cutoff dates, at offsets that match the thresholds used by the jobs.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.building import to_epoch_seconds, make_inbox_lines

DAYS_BY_MONTH = {1: [1], 2: [29], 3: [3, 5, 31], 4: [1, 16, 17, 22, 24, 28, 30], 5: [1]}
DAYS = [date(2023, 12, 28)] + [
    date(2024, month, day) for month, days in DAYS_BY_MONTH.items() for day in days
]
OFFSETS_IN_SECONDS = [
    0,
    0,
    1e-6,
    0.5,
    1,
    60,
    299,
    300,
    301,
    900,
    1800,
    3600,
    17 * 3600,
    86399,
]

CUSTOMER_IDS = ["guest"] * 5 + ["", " C1", "c1", "Ç1"] + [f"C{n}" for n in range(6)]
SKUS = ["S0"] * 4 + ["", "s:1", "Ś1"] + [f"S{n}" for n in range(1, 6)]
EVENT_TYPES = (
    ["page_view"] * 4
    + ["add_to_cart", "checkout_start", "purchase"] * 2
    + ["Purchase", ""]
)


class RandomDataGenerator(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.07 else value

    def pick(self, values):
        return self.maybe(self.choice(values))

    def moment(self) -> datetime:
        offset, jitter = self.choices(OFFSETS_IN_SECONDS, k=2)
        midnight = datetime.combine(self.choice(DAYS), datetime.min.time())
        return midnight + timedelta(
            seconds=offset + self.choice([-jitter, 0, 0, jitter])
        )

    def money(self) -> Decimal | None:
        return self.maybe(
            Decimal(self.choice(["0", "0.01", "10", "10", "19.99", "-5", "1234.56"]))
        )

    def with_copies(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 8) + [rows[0]] * 20
        self.shuffle(rows)
        return rows


def generate_edge_case_feeds(seed: int) -> dict[str, list]:
    rng = RandomDataGenerator(seed)
    rates = [
        (day, rng.maybe(Decimal(rng.randint(900_001, 1_299_999)) / 10**6))
        for day in DAYS
    ]
    return {
        "web_events": rng.with_copies(_generate_events(rng)),
        "opdb_feed": rng.with_copies(_generate_opdb_rows(rng)),
        "catalog_snapshots": rng.with_copies(_generate_snapshots(rng)),
        "fx_rates": rng.sample(rates[1:], len(rates) - 4),
        **_build_inbox_feeds(),
    }


def _generate_events(rng: RandomDataGenerator) -> list[tuple]:
    rows = []
    for _ in range(1200):
        ts = rng.moment()
        load_day = ts.date() + timedelta(days=rng.choice([-1, 0, 0, 0, 1, 2, 7]))
        rows.append(
            (
                rng.maybe(f"e{rng.randrange(1500)}"),
                rng.maybe(ts),
                rng.pick(CUSTOMER_IDS + ["browser"]),
                rng.pick(EVENT_TYPES),
                rng.pick(SKUS + ["unlisted"]),
                rng.pick(["mobile", "desktop", "", "télé "]),
                rng.maybe(load_day),
            )
        )
    # Add a burst of crawler traffic that spans midnight.
    start = datetime(2024, 4, 16, 23, 59, 20)
    for n in range(45):
        ts = start + timedelta(seconds=2 * n)
        rows.append(
            (f"b{n}", ts, "crawler", "page_view", f"S{n % 3}", "desktop", ts.date())
        )
    return rows


def _generate_opdb_rows(rng: RandomDataGenerator) -> list[dict]:
    """Generate rows with the fields of every table, so only `source_table` identifies the type."""
    source_tables = (
        ["customers"] * 2 + ["orders"] * 3 + ["order_items"] * 8 + ["Orders"]
    )
    return [
        {
            "source_table": rng.pick(source_tables),
            "customer_id": rng.pick(CUSTOMER_IDS + [f"rare{rng.randrange(30)}"] * 4),
            "status": rng.pick(["active", "blocked", "paid", "cancelled", "Cancelled"]),
            "country": rng.pick(["FR", "US", "unknown"]),
            "op_ts": rng.maybe(rng.moment()),
            "order_id": rng.pick([7] + [rng.randrange(160)] * 12),
            "order_timestamp": rng.maybe(to_epoch_seconds(rng.moment())),
            "currency": rng.pick(["EUR", "EUR", "USD", "eur"]),
            "total_amount": rng.money(),
            "sku": rng.pick(SKUS + ["unlisted"]),
            "quantity": rng.pick([1, 1, 2, 5, 0, -1]),
            "unit_price": rng.money(),
            "file_day": rng.choice(DAYS),
        }
        for _ in range(1000)
    ]


def _generate_snapshots(rng: RandomDataGenerator) -> list[tuple]:
    return [
        (
            rng.pick(SKUS),
            rng.pick(["lamp"] * 6 + ['Lamp, 12"']),
            rng.pick(["home"] * 6 + ["unknown", "Home", "toys", "décor", "audio ", ""]),
            rng.pick([Decimal("4.50")] * 6 + [Decimal("0")]),
            rng.pick([True] * 6 + [False]),
            rng.pick(DAYS[1:]),
        )
        for _ in range(160)
    ]


def _build_inbox_feeds() -> dict[str, list]:
    # Synthetic, intentionally malformed lines.
    malformed_lines = [
        "",
        "   ",
        "\t",
        "null",
        "[1]",
        "oops",
        '{"a": 1',
        '{"a": 1} x',
        "{}{}",
        "{}",
    ]
    order = {
        "table": "orders",
        "order_id": 7,
        "order_timestamp": 1714521600,
        "currency": "EUR",
    }
    customer = {
        "table": "customers",
        "customer_id": "Ç1",
        "op_ts": "2024-05-01T01:00:00+02:00",
    }
    opdb_records = [
        order | {"total_amount": 10.005},
        order | {"total_amount": 3, "note": [1]},
        order | {"total_amount": "3"},
        order | {"total_amount": 10**16},
        order | {"order_id": 2**63},
        order | {"order_id": 7.5},
        order | {"order_id": None, "Order_ID": 8},
        order | {"status": 1},
        order | {"table": "refunds"},
        customer,
        customer | {"op_ts": "2024-05-01T01:00:00"},
        {"table": "order_items", "order_id": 7, "quantity": -1},
    ]
    page_view = {
        "event_id": "e1",
        "ts": "2023-12-01T10:00:00.25Z",
        "event": "page_view",
    }
    events = [
        page_view | {"load_day": "2024-05-01", "consent": True},
        page_view | {"load_day": "2024-02-30"},
        page_view | {"event": "search", "screen": {"w": 1}},
        page_view | {"event_id": None, "device": 'a "b"\\'},
    ]
    opdb_lines, event_lines = (
        [json.dumps(record) for record in feed] for feed in (opdb_records, events)
    )
    catalog_lines = [
        "sku,title,category,unit_cost,active_flag,snapshot_date",
        'S1,"Lamp, 12""", home ,1.005,TRUE,2024-05-02',
        ',"",,,,',
        "",
        "S1,lamp,home,1,true",
        "S1,lamp,home,1,yes,2024-05-02",
        'S1,"lamp,home,1,true,2024-05-02',
    ]
    rate_lines = [
        "2024-01-01,9.9",
        '"2024-04-24","1.1000005"',
        "2024-04-28,1.5",
        "2024-04-30,",
        "2024-04-31,1",
        "2024-04-17,1,1",
        ",1",
        "2024-06-01,1.2",
    ]
    parquet_costs = [2.675, float("nan"), float("inf"), 1e16, 1e-7, 12345678.9, None]
    return {
        "inbox_opdb": make_inbox_lines(
            "a b+%20[1].jsonl", "05-01", opdb_lines[:1] + malformed_lines
        )
        + make_inbox_lines("b.jsonl", "05-02", opdb_lines * 2),
        "inbox_web_events": make_inbox_lines("a.jsonl", "05-01", event_lines[:1])
        + make_inbox_lines("blank.jsonl", "05-01", [" "])
        + make_inbox_lines("é=1.jsonl", "05-03", event_lines + malformed_lines),
        "inbox_catalog_csv": make_inbox_lines("products.csv", "05-02", catalog_lines),
        "inbox_catalog_parquet": [
            ("products.parquet", "S2", "", None, cost, False, snapshot_date)
            for cost in parquet_costs
            for snapshot_date in ("2024-05-03", "2024-5-3", "", None)
        ],
        "inbox_fx": make_inbox_lines("z.csv", "05-01", rate_lines)
        + make_inbox_lines("a.csv", "05-02", ["date,eur_usd", "2024-04-28,1.25"]),
    }
