"""Generate a small random shop dataset with ties, nulls, duplicates, boundary values and hot keys.

All names, contact details, passwords and texts are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import LOOKUP_CODES, at

# A second code named Cancelled, and a category whose name collides with the missing-value label.
EDGE_CASE_CODES = [(5, "old_status", "Cancelled"), (24, "product_category", "Unknown")]
STATUSES = [1, 1, 2, 2, 3, 3, 3, 4, 5, 99]
# The jobs' default cutoffs, plus the New York DST gap and overlap hours.
BOUNDARY_TIMESTAMPS = [
    "2023-05-01",
    "2024-03-10T02:00",
    "2024-09-01",
    "2024-11-03T01:00",
    "2025-01-15",
    "2025-02-01",
    "2025-02-27",
]
OFFSETS = [
    timedelta(minutes=minutes) for minutes in (-1440, -10, 0, 0, 10, 30, 60, 1440, 2880)
]
MICROSECOND_OFFSETS = [timedelta(microseconds=micros) for micros in (0, 0, 0, 1, -1)]
PRICES = [
    None,
    *map(Decimal, ("0", "-2.50", "0.01", "9.99", "9.99", "120", "99999.99")),
]
BIRTH_DATES = [
    None,
    date(1900, 1, 1),
    date(1964, 2, 28),
    date(1984, 2, 28),
    date(1984, 2, 29),
    date(1999, 3, 1),
    date(2025, 2, 28),
    date(2025, 3, 1),
]
WORDS = [
    "widget",
    "Widgets",
    "CAFÉ",
    "cafe",
    "50%",
    "usb_c",
    "黒",
    "a.b",
    "📦box",
    "aaaaaaaaaa",
]
SEARCH_TERMS = [
    None,
    "",
    "  ",
    " WIDGET ",
    "idg",
    "%",
    "_",
    "a",
    "widgt",
    "widgetz",
    "cafés",
    "t c",
    "a b",
    "📦bax",
    "aaaaaaaaa",
    "widget cafe",
    "zzzz zzzz",
    "a*b",
    "x" * 300,
]
TEXTS = [
    None,
    "",
    " \n",
    "Great!",
    "GREAT! ",
    "great!\r\n",
    "so\t bad",
    "so bad",
    "So bad.",
]
NAMES = [None, "", " ", "Ann Lee", " Ann Lee", "Lee, Ann", "Bo Ek", "ロタル"]
EMAILS = [
    None,
    "",
    " ",
    *["none@shop.example"] * 9,
    *[f"P{n}@shop.example " for n in range(12)],
]
PHONES = [
    None,
    "n/a",
    "٣٣",
    *[f"+999 {n}" for n in range(25)],
    *[f"999-{n}" for n in range(25)],
]
TIMESTAMP_STRINGS = [
    None,
    "",
    "soon",
    "2023-03-01 10:00:00",
    " 01/03/2023 10:00 ",
    "2023-02-30 10:00:00",
    "2024-03-10 02:30:00",
    "2023-03-01 24:00:00",
    "2023-03-01 23:59:60",
    "1/3/2023 10:00",
    "2023-03-01T10:00:00",
    "2023-03-01 10:00:00\n",
    "29/02/2024 00:00",
    "29/02/2023 00:00",
    "0000-01-01 00:00:00",
    "0001-01-01 00:00:00",
    "1582-10-10 00:00:00",
]
NUMERIC_STRINGS = [
    None,
    "",
    "1",
    " 2 ",
    "-1",
    "+1",
    "007",
    "1234567890",
    "1,234.5",
    "1,23",
    "1.234",
    "12,345,678.90",
    "1234,567",
    "٣",
    "1\n",
    "1.",
    ".5",
    "1e3",
]


def make_legacy_row(
    order_id: int | None, line_no: int | None = 1, **overrides: object
) -> dict:
    """Build a valid legacy extract row, then apply the given field overrides."""
    order = {
        "order_time": "2023-03-01 10:00:00",
        "status_name": "Cancelled",
        "method_name": "Card",
    }
    line = {"product_id": 1, "quantity_text": "2", "price_text": "1,000.5"}
    return {
        "order_id": order_id,
        "line_no": line_no,
        "customer_id": 1,
        **order,
        **line,
        **overrides,
    }


# Orders found only in the legacy extract: the first is valid, and each of the rest has one defect.
LEGACY_ROWS = [
    *[make_legacy_row(900)] * 2,
    make_legacy_row(
        900, order_time=" 01/03/2023 10:00", quantity_text=" 02", price_text="1000.50"
    ),
    make_legacy_row(900, 2, quantity_text="-1", price_text="1"),
    *[make_legacy_row(order_id) for order_id in range(901, 907)],
    make_legacy_row(901, None),
    make_legacy_row(902, 2, price_text="1,23", customer_id=77),
    make_legacy_row(903, 2, product_id=77),
    make_legacy_row(904, 2, status_name="cancelled"),
    make_legacy_row(905, quantity_text="3"),
    make_legacy_row(906, 2, method_name="Wallet"),
    *[(None,)] * 2,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    pick = rng.choice

    def random_timestamp() -> datetime:
        return at(pick(BOUNDARY_TIMESTAMPS)) + pick(OFFSETS) + pick(MICROSECOND_OFFSETS)

    def skewed_id(max_id: int) -> int:
        """Return a random ID skewed toward hot key 1, occasionally outside the existing range."""
        return 1 if rng.random() < 0.35 else rng.randint(-1, max_id + 2)

    def nullable_id(max_id: int) -> int | None:
        return None if rng.random() < 0.08 else skewed_id(max_id)

    def make_product_name() -> str | None:
        words = rng.sample(WORDS, pick([0, 1, 2, 4, 4, 5, 5, 9, 10]))
        return pick([None, *[" ".join(words)] * 8, " " + "  ".join(words)])

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        all_rows = rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * 20
        return rng.sample(all_rows, len(all_rows))

    def make_supplier_patch() -> dict | None:
        fields = {
            "supplier_name": pick(NAMES),
            "contact_email": pick([None, "", "a@x.example"]),
        }
        return pick(
            [None, *[{**fields, "country": pick([None, None, "GB", "NL"])}] * 5]
        )

    def make_request(request_id: int) -> tuple:
        request_types = [
            "day_products",
            "update_supplier",
            "delete_order",
            *["search"] * 4,
        ]
        request_type = "deactivate_customer" if request_id < 8 else pick(request_types)
        return (
            request_id,
            request_type,
            random_timestamp(),
            nullable_id(12),
            nullable_id(300),
            nullable_id(5),
            pick(SEARCH_TERMS),
            make_supplier_patch(),
        )

    def make_legacy_order_line() -> tuple:
        order = (
            nullable_id(40),
            pick([None, 1, 2, 3]),
            pick(TIMESTAMP_STRINGS),
            pick([None, "Shipped"]),
            "Card",
        )
        customer = (nullable_id(60), pick(NAMES), None)
        product = (
            nullable_id(30),
            pick(WORDS),
            pick([None, "Home"]),
            nullable_id(60),
            pick(NAMES),
        )
        return (
            *order,
            *customer,
            *product,
            pick(["1", pick(NUMERIC_STRINGS)]),
            pick(NUMERIC_STRINGS),
        )

    def make_customer(customer_id: int) -> tuple:
        details = (
            pick(NAMES),
            pick(EMAILS),
            pick([None, "+999 1"]),
            pick(BIRTH_DATES),
            "GB",
        )
        closed_on = pick([None, date(2024, 9, 1)])
        return (customer_id, *details, date(2023, 1, 1), rng.random() < 0.6, closed_on)

    def make_legacy_customer(record_id: int) -> tuple:
        source_system = pick(["webshop", "store", "phone_desk", "fax", "kiosk"])
        details = (pick(NAMES), pick(EMAILS), pick(PHONES), pick(BIRTH_DATES))
        credentials = (pick([None, "", "test-only-é"]), pick([None, "", "00ff"]))
        updated_at = pick([None, at("2021-01-01"), at("2022-01-01"), at("2022-10-01")])
        return (
            record_id,
            source_system,
            nullable_id(20),
            *details,
            *credentials,
            updated_at,
        )

    line_counts = {
        order_id: pick([0, 1, 1, 1, 1, 2, 3, 6]) for order_id in range(-1, 303)
    } | {1: 250}
    items = [
        (order_id, line_no, skewed_id(30), pick([1, 1, 1, 1, 2, 0, -1]), pick(PRICES))
        for order_id, line_count in line_counts.items()
        for line_no in range(1, line_count + 1)
    ]
    bundle_items = [
        (order_id, 10 + product_id, product_id, 1, pick(PRICES))
        for order_id in range(2, 24)
        for product_id in range(1, 8)
        if rng.random() < 0.93
    ]
    return {
        "lookup_codes": LOOKUP_CODES + EDGE_CASE_CODES,
        "customers": [make_customer(customer_id) for customer_id in range(13)],
        "suppliers": [
            (n, pick(NAMES), pick(EMAILS), pick([None, "GB"])) for n in range(6)
        ],
        "products": [
            (
                n,
                make_product_name(),
                pick([None, 99, 3, 21, 21, 22, 22, 22, 24]),
                nullable_id(5),
                pick(PRICES),
                pick(TEXTS),
            )
            for n in [*range(31), *range(100, 160)]
        ],
        "inventory": [(n, pick([None, -3, 0, 40])) for n in range(3, 32)],
        "customer_orders": [
            (
                n,
                nullable_id(12),
                random_timestamp(),
                pick(STATUSES),
                pick([None, 11, 11, 12, 98]),
            )
            for n in range(301)
        ],
        "order_items": items + bundle_items,
        "status_changes": add_duplicates(
            [
                (
                    n,
                    skewed_id(300),
                    pick([1, 2, pick(STATUSES)]),
                    random_timestamp(),
                    random_timestamp(),
                )
                for n in range(900)
            ]
        ),
        "review_submissions": add_duplicates(
            [
                (
                    n,
                    nullable_id(12),
                    nullable_id(30),
                    pick([None, 0, 1, 2, 3, 4, 5, 6]),
                    pick(TEXTS),
                    random_timestamp(),
                )
                for n in range(400)
            ]
        ),
        "service_requests": add_duplicates(
            [make_request(request_id) for request_id in range(600)]
        ),
        "legacy_customers": add_duplicates(
            [make_legacy_customer(record_id) for record_id in range(60)]
        ),
        "legacy_order_lines": add_duplicates(
            [make_legacy_order_line() for _ in range(150)]
        )
        + LEGACY_ROWS,
    }
