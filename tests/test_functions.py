"""Tests for column functions on edge cases that a naive expression gets wrong."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from campusmeter.functions import classify, documents, numbers, text, times
from tests.support import create_dataframe


@pytest.fixture
def apply(spark):
    """Provide a helper that evaluates a column function on each case and returns the results keyed by input."""

    def evaluate(column_fn, arg_types, cases):
        arguments = [case if isinstance(case, tuple) else (case,) for case in cases]
        df = create_dataframe(
            spark,
            ", ".join(
                f"c{index} {data_type}" for index, data_type in enumerate(arg_types)
            ),
            arguments,
        )
        return dict(
            zip(
                cases,
                df.select(column_fn(*map(F.col, df.columns)))
                .toArrow()
                .column(0)
                .to_pylist(),
            )
        )

    return evaluate


def test_nearest_hour_rounds_half_away_from_zero(apply):
    cases = {
        1799: 0,
        1800: 1,
        9000: 3,
        -1799: 0,
        -1800: -1,
        2**62 + 896: 1281023894007608,
        None: None,
    }
    assert apply(numbers.nearest_hour, ["long"], cases) == cases


def test_percent_of_rounds_half_to_even_only_on_exact_ties(apply):
    cases = {
        (1, 800): "0.12",
        (3, 800): "0.38",
        (10**15 + 1, 8 * 10**17): "0.13",
        (1, 3): "33.33",
        (7, 7): "100.00",
        (0, 0): "0.00",
    }
    assert apply(numbers.percent_of, ["long", "long"], cases) == {
        key: Decimal(value) for key, value in cases.items()
    }


def test_timestamps_in_dst_gap_preserve_wall_clock_time(apply):
    in_gap = "2017-10-01 02:30:00.750"
    after_gap = "2017-10-01 03:30:00"
    assert apply(times.clock_text, ["timestamp_ntz"], [in_gap]) == {
        in_gap: "2017-10-01 02:30:00"
    }
    assert apply(
        times.seconds_between, ["timestamp_ntz"] * 2, [(in_gap, after_gap)]
    ) == {(in_gap, after_gap): 3599}


def test_subtract_months_clamps_to_month_end():
    assert times.subtract_months(date(2018, 5, 31), 3) == date(2018, 2, 28)
    assert times.subtract_months(datetime(2020, 2, 29, 6), 12) == datetime(
        2019, 2, 28, 6
    )


def test_parse_unsigned_int_accepts_only_ascii_digits(apply):
    cases = {
        "007": 7,
        "1234": None,
        "-1": None,
        "1\n": None,
        " 1": None,
        "١": None,
        "": None,
    }
    assert (
        apply(lambda value: text.parse_unsigned_int(value, 3), ["string"], cases)
        == cases
    )


def test_decimal_number_is_stricter_than_cast(apply):
    cases = {
        "-0.5": -0.5,
        "1e3": 1000.0,
        "2.": 2.0,
        "NaN": None,
        "Infinity": None,
        "1d": None,
        "null": None,
    }
    assert apply(text.decimal_number, ["string"], cases) == cases


def test_iso_date_rejects_invalid_and_malformed_dates(apply):
    cases = {
        "2016-02-29": date(2016, 2, 29),
        "2017-02-29": None,
        "2017-2-1": None,
        "2017-02-01T": None,
    }
    assert apply(text.iso_date, ["string"], cases) == cases


def test_trim_blanks_and_trim_white_space_strip_different_characters(apply):
    padded = "\n\t a  b\u00a0 \t"
    assert apply(text.trim_blanks, ["string"], [padded, None]) == {
        padded: "\n\t a  b\u00a0",
        None: "",
    }
    assert apply(text.trim_white_space, ["string"], [padded, None]) == {
        padded: "a  b",
        None: "",
    }


def test_parse_strict_json_returns_null_instead_of_partial_results(apply):
    # Synthetic documents; all but the first two are deliberately malformed or violate the schema.
    cases = {
        '[{"a": 1, "b": 2}] ': [{"a": 1}],
        "[]": [],
        '[{"a": 1}, {"a": ': None,
        '[{"a": 1}] and more': None,
        '[{"a": 1}]}': None,
        '[{"a": 1}, {"a": "x"}]': None,
        '{"a": 1}': None,
        "[{'a': 1}]": None,
        "": None,
    }
    assert (
        apply(
            lambda body: documents.parse_strict_json(body, "array<struct<a: int>>"),
            ["string"],
            cases,
        )
        == cases
    )


def test_dominant_code_skips_first_code_on_ties_but_defaults_to_it_on_null_weights(
    apply,
):
    cases = {
        (50, 50, 0): 2,
        (40, 20, 40): 3,
        (30, 30, 30): 2,
        (90, 5, 5): 1,
        (10, 90, None): 1,
    }
    codes = [F.lit(code) for code in (1, 2, 3)]
    assert (
        apply(
            lambda *weights: classify.dominant_code(codes, weights), ["int"] * 3, cases
        )
        == cases
    )
