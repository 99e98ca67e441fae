import hashlib
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from tests.support import at, create_df, collect_sorted_rows
from tillworks.functions.dates import age_years, seconds_between, time_bucket
from tillworks.functions.hashing import pbkdf2_sha256
from tillworks.functions.money import sum_line_totals
from tillworks.functions.parsing import parse_price, parse_quantity, parse_timestamp
from tillworks.functions.text import (
    extract_digits,
    distinct_words,
    folded,
    normalize_case_and_whitespace,
)
from tillworks.operators.fingerprints import fingerprints


def check(spark, expression: Column, cases: dict, data_type: str = "string") -> None:
    input_df = create_df(spark, [(value,) for value in cases], f"value {data_type}")
    actual = input_df.select("value", expression.alias("result")).toArrow().to_pydict()
    assert dict(zip(actual["value"], actual["result"], strict=True)) == cases


@pytest.mark.parametrize(
    ("day", "leap_day_age"),
    [(date(2025, 2, 28), 40), (date(2025, 3, 1), 41), (date(2024, 2, 29), 40)],
)
def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(
    spark, day, leap_day_age
):
    check(spark, age_years("value", day), {date(1984, 2, 29): leap_day_age}, "date")


def test_age_counts_completed_years(spark):
    cases = {
        date(1960, 8, 1): 41,
        date(1960, 8, 2): 40,
        date(2001, 8, 1): 0,
        date(2001, 8, 2): None,
        None: None,
    }
    check(spark, age_years("value", date(2001, 8, 1)), cases, "date")


def test_durations_ignore_daylight_saving(spark):
    timestamps_df = create_df(
        spark,
        [(at("2024-03-10"), at("2024-03-10T02:30:00.5"))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert timestamps_df.select(seconds_between("a", "b")).first()[0] == Decimal(
        "9000.5"
    )


def test_time_bucket_includes_start_and_excludes_end(spark):
    cases = {
        at("2024-03-10T02:30"): at("2024-03-10T02:30"),
        at("2024-03-10T02:29:59.999999"): at("2024-03-10T02:00"),
        at("1969-12-31T23:59"): at("1969-12-31T23:30"),
    }
    check(spark, time_bucket("value", timedelta(minutes=30)), cases, "timestamp_ntz")


def test_totals_are_exact_up_to_max_supported_value(spark):
    max_price = Decimal("9999999999.99")
    cent = Decimal("0.01")
    rows = [
        (1, 1_000_000, max_price),
        (1, 999_999, cent),
        (2, -3, Decimal("0.35")),
        (3, 5, None),
    ]
    order_items_df = create_df(
        spark, rows, "order_id int, quantity int, unit_price decimal(12,2)"
    )
    totals = collect_sorted_rows(
        order_items_df.groupBy("order_id").agg(sum_line_totals())
    )
    assert totals == [
        (1, Decimal("9999999999999999.99")),
        (2, Decimal("-1.05")),
        (3, 0),
    ]


# The malformed values below are synthetic test data.
def test_parse_timestamp_requires_valid_value_and_exact_format(spark):
    valid_cases = {
        " 2023-03-01 10:00:05 ": at("2023-03-01T10:00:05"),
        "29/02/2024 23:59": at("2024-02-29T23:59"),
    }
    invalid_inputs = [
        "29/02/2023 10:00",
        "2023-3-01 10:00:00",
        "2023-03-01",
        "2023-03-01 10:00:60",
        "",
        None,
    ]
    check(spark, parse_timestamp("value"), valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_quantity_accepts_up_to_nine_ascii_digits(spark):
    invalid_inputs = ["1234567890", "+1", "1.0", "1,000", "\t1", "1\n", "٣", "-", None]
    check(
        spark,
        parse_quantity("value"),
        {" -07 ": -7, "999999999": 999999999} | dict.fromkeys(invalid_inputs),
    )


def test_parse_price_requires_consistent_thousands_separators(spark):
    valid_cases = {
        "1,234.5": Decimal("1234.50"),
        "-999,999,999.99": Decimal("-999999999.99"),
        "7": 7,
    }
    invalid_inputs = [
        "1234,567",
        "1,23",
        "1,000,000,000",
        "1.234",
        "1.",
        ".5",
        "1e3",
        None,
    ]
    check(spark, parse_price("value"), valid_cases | dict.fromkeys(invalid_inputs))


def test_only_spaces_are_trimmed(spark):
    check(
        spark,
        folded("value"),
        {" CAFÉ ": "café", "ΟΔΟΣ": "οδος", "\tA": "\ta", "  ": None, None: None},
    )
    check(
        spark,
        normalize_case_and_whitespace("value"),
        {"\tA \r\n b ": "a b", "\n": None, "a b": "a b"},
    )
    check(spark, extract_digits("value"), {"+9 (1)-2": "912", "٣": None})
    check(
        spark, distinct_words("value"), {" A  b, a": ["a", "b,"], " ": [], None: None}
    )


def test_password_hashes_match_hashlib(spark):
    # These passwords are synthetic test data.
    passwords = ["", " test-only-é ", "x" * 500]
    cases = {
        password: hashlib.pbkdf2_hmac("sha256", password.encode(), b"0a", 7).hex()
        for password in passwords
    }
    check(spark, pbkdf2_sha256(col("value"), lit("0a"), 7), cases | {None: None})


def test_checksums_detect_changes_and_ignore_row_order(spark):
    base = [("a", None), ("b", "c")]
    variants = {
        "base": base,
        "value changed": [("a", None), ("b", "d")],
        "null made empty": [("a", ""), ("b", "c")],
        "value moved to a null": [(None, "a"), ("b", "c")],
        "values swapped": [("a", None), ("c", "b")],
        "boundary moved": [("a", None), ("bc", "")],
        "row removed": base[:1],
        "row added twice": base + [("x", "y")] * 2,
        "no rows": [],
    }
    tables = {
        name: create_df(spark, rows, "x string, y string")
        for name, rows in variants.items()
    }
    actual = fingerprints({**tables, "shuffled": tables["base"].repartition(3)})
    assert actual.pop("shuffled") == actual["base"]
    assert len({fingerprint.checksum for fingerprint in actual.values()}) == len(
        variants
    )
