"""Tests for lenient casts and exact decimal amounts. All malformed inputs are synthetic."""

import itertools
import math
import re
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions.casts import (
    file_date,
    to_boolean,
    to_date,
    to_integer,
    to_number,
)
from ledgerloom.functions.money import to_money
from ledgerloom.functions.periods import next_closing_date
from ledgerloom.models.gold import build_daily_summary
from ledgerloom.runtime.frames import create_local_df
from tests import made_up


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def read(request, spark, configure):
    """Return a helper that applies a cast to strings. Results must not depend on the session's ANSI mode."""
    configure({"spark.sql.ansi.enabled": request.param})

    def apply_cast(cast_fn, texts):
        df = create_local_df(
            spark, [(text,) for text in texts], "text string"
        ).repartition(2)
        return dict(df.select("text", cast_fn("text")).collect())

    return apply_cast


def test_to_number_parses_valid_input_and_returns_null_otherwise(read):
    valid = {
        "12": 12.0,
        " -1.50 ": -1.5,
        "+.5": 0.5,
        "7.": 7.0,
        "1.2E+01": 12.0,
        "1e-400": 0.0,
    }
    invalid = [None, "", ".", "1,200", "$5", "5\n", "\t5", "٥"]
    invalid += ["5d", "1f", "NaN", "inf", "Infinity", "1e999", "0x1p3"]
    assert read(to_number, [*valid, *invalid]) == valid | dict.fromkeys(invalid)


def test_to_number_matches_regex_on_all_short_strings(read):
    texts = [
        "".join(chars)
        for length in range(1, 5)
        for chars in itertools.product("01.e-+ dxp\t", repeat=length)
    ]
    number_pattern = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *")
    assert read(to_number, texts) == {
        text: float(text) if number_pattern.fullmatch(text) else None for text in texts
    }


def test_to_number_validates_long_strings_without_truncation(read):
    digits = "1" + "0" * 200
    expected = {digits: 1e200, digits * 50: None, digits + "x": None}
    assert read(to_number, expected) == expected


def test_to_integer_rounds_half_away_from_zero_within_int32_range(read):
    expected = {
        "14.5": 15,
        "-14.5": -15,
        "14.49": 14,
        "1e2": 100,
        "2147483647.4": 2**31 - 1,
        "2147483647.5": None,
    }
    assert read(to_integer, [*expected, "EOM", "1e300"]) == expected | {
        "EOM": None,
        "1e300": None,
    }


def test_to_date_parses_valid_input_and_returns_null_otherwise(read):
    valid = [
        "2024-01-02",
        "2024-1-2",
        "2024/01/02",
        " 2024-01-02 ",
        "2024-01-02T23:59:00Z",
        "2024/1/2 7:05",
    ]
    invalid = [
        None,
        "",
        "2024",
        "2024-01",
        "20240102",
        "2023-02-29",
        "2024-01/02",
        "0000-01-01",
        "2024-01-02 x",
    ]
    assert read(to_date, valid + invalid) == dict.fromkeys(
        valid, date(2024, 1, 2)
    ) | dict.fromkeys(invalid)


def test_to_date_fast_path_rejects_malformed_dates(read):
    def parse_expected_date(text):
        match = re.fullmatch(r" *(\d{4})([-/])(\d\d?)\2(\d\d?) *", text, re.ASCII)
        try:
            return match and date(*map(int, match.group(1, 3, 4)))
        except ValueError:
            return None

    texts = {"2024-11-12"}
    for _ in range(2):
        texts |= {
            text[:i] + char + text[i + 1 :]
            for text in texts
            for i in range(10)
            for char in "01-/+ T\té"
        }
    assert read(to_date, texts) == {text: parse_expected_date(text) for text in texts}


def test_to_boolean_accepts_only_true_or_false_without_trimming(read):
    expected = {
        "true": True,
        "FALSE": False,
        " true": None,
        "yes": None,
        "1": None,
        "": None,
        None: None,
    }
    assert read(to_boolean, expected) == expected


def test_file_date_uses_first_date_in_file_name(read):
    expected = {
        "accounts_2025-02-01.csv": date(2025, 2, 1),
        "accounts_2025-02-01_2025-03-01.csv": date(2025, 2, 1),
        "accounts_12025-02-011.csv": date(2025, 2, 1),
        "accounts_2xxx-xx-x1_2025-03-01.csv": date(2025, 3, 1),
        "fix-2025-03-01.csv": date(2025, 3, 1),
        "accounts_2025-02-30_2025-03-01.csv": None,
        "accounts_0000-01-01.csv": None,
        "accounts_manual.csv": None,
    }
    assert read(file_date, expected) == expected


def test_to_money_parses_decimals_without_floating_point_error(read):
    expected = {
        "2.00005": Decimal("2.0001"),
        " -2.00005 ": Decimal("-2.0001"),
        "2.000049999999999999999": Decimal("2.0000"),
        "99999999999999.9999": Decimal("99999999999999.9999"),
        "5.807E+01": Decimal("58.07"),
        "0e99": Decimal(0),
        "1e-999999999": Decimal(0),
        "1e14": None,
        "n/a": None,
    }
    assert (
        read(lambda col_name: to_money(F.col(col_name), to_number(col_name)), expected)
        == expected
    )


def test_decimal_overflow_raises_only_on_aggregation(spark):
    facts_df = made_up.facts(spark, {"amount": "1e20"})
    assert math.isclose(facts_df.first()._signed_amount, -1e20)
    with pytest.raises(Exception, match="too large for decimal"):
        build_daily_summary(facts_df).collect()


def test_next_closing_date_clamps_to_month_end(spark):
    cases = {
        ("2024-02-10", 31): "2024-02-29",
        ("2024-01-31", 30): "2024-02-29",
        ("2024-12-16", 15): "2025-01-15",
    }
    df = create_local_df(spark, cases, "day string, cycle int")
    closing_dates_df = df.select(
        "*", next_closing_date(F.col("day").cast("date"), F.col("cycle")).cast("string")
    )
    assert {
        (day, cycle): closing_date
        for day, cycle, closing_date in closing_dates_df.collect()
    } == cases
