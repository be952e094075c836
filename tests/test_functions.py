import datetime
import itertools
import math

import pytest
from pyspark.sql.functions import expr, left, lit

from passerby.functions import bands, dates, sql, text
from passerby.functions.numbers import safe_cast, parse_number
from passerby.sources.tables import create_local_df
from passerby.vocabulary import MOVEMENTS, OTS, PAS


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression and maps each input to its result."""

    def evaluate_expression(expression, inputs, **columns):
        rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
        expression = expr(expression) if isinstance(expression, str) else expression
        return dict(
            zip(
                inputs,
                (
                    row[0]
                    for row in create_local_df(spark, rows, columns)
                    .select(expression)
                    .collect()
                ),
            )
        )

    return evaluate_expression


def test_title_case_matches_python(evaluate):
    words = [
        "CAR_CITY",
        "non_pedestrians",
        "ALL ",
        " all",
        "a  b",
        "x-1y",
        "o'neil",
        "ÉCOLE_été",
        "",
        "$1\\",
        "a\nb",
    ]
    expected = {**{word: word.title() for word in words}, None: None}
    assert (
        evaluate(text.title_case("word", MOVEMENTS), expected, word="string")
        == expected
    )


def test_all_modalities_flag_ignores_case_but_not_whitespace(evaluate):
    expected = {
        ("ALL", "aLl"): 1,
        ("ALL ", "ALL"): 0,
        (None, "ALL"): 0,
        ("All", "Workers"): 0,
        (None, None): 0,
    }
    assert (
        evaluate(text.all_modalities_flag("a", "b"), expected, a="string", b="string")
        == expected
    )


def test_normalize_site_id_accepts_only_whole_numbers(evaluate):
    expected = {" 041.0 ": "41", "41337": "41337", "000": "0", "9" * 18: "9" * 18}
    expected.update(
        dict.fromkeys(
            ["41.5", "41b", "TBC", "", None, "-1", "1e3", "9" * 19, "41\n", "٤١"]
        )
    )
    assert evaluate(text.normalize_site_id("id"), expected, id="string") == expected


def test_parse_boolean_flag_handles_free_text(evaluate):
    expected = {
        " Yes ": 1,
        "1.0": 1,
        "ACTIVE\t": 1,
        "inactive": 0,
        "n": 0,
        "maybe": None,
        "100": None,
        "": None,
        None: None,
    }
    assert (
        evaluate(text.parse_boolean_flag("flag"), expected, flag="string") == expected
    )


def test_dates_from_parts_match_python_datetime(evaluate):
    def date_or_none(*parts):
        try:
            return datetime.date(*parts)
        except (TypeError, ValueError):
            return None

    cases = list(
        itertools.product(
            [None, 0, 99, 1900, 2000, 2024, 2025, 10000],
            range(14),
            [None, 0, 1, *range(28, 33)],
        )
    )
    columns = {"y": "int", "m": "int", "d": "int"}
    assert evaluate(dates.date_from_parts(*columns), cases, **columns) == {
        ymd: date_or_none(*ymd) for ymd in cases
    }
    expected_months = {
        ymd: date_or_none(*ymd) and date_or_none(*ymd).isoformat()[:7] for ymd in cases
    }
    assert (
        evaluate(dates.year_month_from_parts(*columns), cases, **columns)
        == expected_months
    )


def test_month_start_is_null_for_invalid_month(evaluate):
    expected = {
        "2025-03": datetime.date(2025, 3, 1),
        "2025-13": None,
        "0-01": None,
        "2025--1": None,
        "": None,
        None: None,
    }
    assert evaluate(dates.month_start("key"), expected, key="string") == expected


def test_week_of_year_resets_on_january_first(evaluate):
    weeks = {
        "2025-01-01": 1,
        "2025-01-05": 1,
        "2025-01-06": 2,
        "2025-12-29": 53,
        "2024-01-01": 1,
        "2012-12-31": 54,
    }
    expected = {datetime.date.fromisoformat(day): week for day, week in weeks.items()}
    assert evaluate(dates.week_of_year("day"), expected, day="date") == expected


def test_report_header_supports_four_period_formats(evaluate):
    date = datetime.date
    expected = {
        (1246, date(2026, 3, 1), date(2026, 5, 31)): "1246 sites · 1 Mar – 31 May 2026",
        (1, date(2026, 5, 4), date(2026, 5, 4)): "1 site · 4 May 2026",
        (
            2,
            date(2025, 11, 15),
            date(2026, 2, 14),
        ): "2 sites · 15 Nov 2025 – 14 Feb 2026",
        (0, None, None): "0 sites · No period",
    }
    assert (
        evaluate(
            dates.report_header("n", "a", "b"), expected, n="bigint", a="date", b="date"
        )
        == expected
    )


def test_ratio_on_boundary_falls_into_upper_band(evaluate):
    band_by_metrics = {
        (100.0, 22.9): "4",
        (100.0, 23.0): "3",
        (100.0, 40.0): "2",
        (100.0, 56.0): "1",
    }
    band_by_metrics.update(
        {(0.0, 5.0): "0", (None, 5.0): "0", (5.0, 0.0): "5", (5.0, None): "5"}
    )
    expected = {(1, 25, *metrics): band for metrics, band in band_by_metrics.items()}
    expected.update(
        {
            (1, 8, 100.0, 50.0): "0",
            (0, 25, 100.0, 50.0): "0",
            (1, None, 100.0, 50.0): "0",
        }
    )
    columns = {"is_grand_total": "int", "hour": "int", PAS: "double", OTS: "double"}
    assert evaluate(left(bands.ratio_band(), lit(1)), expected, **columns) == expected


def test_inflation_status_thresholds(evaluate):
    expected = {
        1.005: "high",
        1e6: "high",
        1.004: "even",
        0.995: "even",
        0.99: "low",
        -1000.0: "low",
    }
    expected.update(dict.fromkeys([1e6 + 1, -1001.0, None]))
    assert (
        evaluate(bands.inflation_status("ratio"), expected, ratio="double") == expected
    )


def test_number_parsing_trims_whitespace_and_nulls_invalid_values(evaluate):
    invalid_cases = dict.fromkeys(
        ["n/a", "NaN", "#VALUE!", "-", "12f", "1,5", "", " ", None]
    )
    doubles = {" 3 ": 3.0, "-.5": -0.5, "1e2": 100.0, "2.": 2.0, **invalid_cases}
    assert evaluate(parse_number("field"), doubles, field="string") == doubles
    integers = {
        "3.0": 3,
        " -7 ": -7,
        "3.5": None,
        "2147483647": 2147483647,
        "2147483648": None,
        **invalid_cases,
    }
    assert (
        evaluate(safe_cast(parse_number("field"), "int"), integers, field="string")
        == integers
    )


def test_row_sum_treats_null_and_nan_as_zero(evaluate):
    expected = {
        (1.0, 2.0): 3.0,
        (None, 2.0): 2.0,
        (math.nan, 2.0): 2.0,
        (None, None): 0.0,
    }
    assert (
        evaluate(sql.row_sum(["a", "b"]), expected, a="double", b="double") == expected
    )


def test_stable_round_rounds_half_up_despite_floating_point_error(evaluate):
    expected = {
        9.374999999999996: 9.38,
        9.375000000000002: 9.38,
        9.3749: 9.37,
        -9.374999999999996: -9.38,
    }
    assert (
        evaluate(sql.stable_round("figure", 2), expected, figure="double") == expected
    )


def test_string_literals_preserve_special_characters(spark):
    values = ["it's", "back\\slash", "100% _", "${env:HOME}", "line\nbreak"]
    assert list(spark.range(1).selectExpr(*map(sql.text, values)).first()) == values
