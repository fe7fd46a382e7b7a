"""Tests for scalar functions on edge cases where they differ from Spark's defaults."""

import json as standard_json
import math
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from fieldhouse.functions import dates, json, numbers, text
from fieldhouse.functions.sql import bind, literal
from tests.support.awkward import MALFORMED_DOCUMENTS
from tests.support.build import evaluate_expression


@pytest.fixture(autouse=True, params=["true", "false"], ids=["ansi", "lenient"])
def ansi_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


def assert_evaluates_to(spark, expression, cases, data_type="string"):
    assert (
        dict(
            zip(
                cases,
                evaluate_expression(spark, expression, cases, data_type),
                strict=True,
            )
        )
        == cases
    )


def test_to_decimal_rounds_half_away_from_zero(spark):
    expected_strings = {
        0.2785: "0.279",
        0.5005: "0.501",
        4.5674: "4.567",
        -4.5675: "-4.568",
        -5e-4: "-0.001",
    }
    cases = {number: Decimal(value) for number, value in expected_strings.items()}
    cases |= dict.fromkeys([math.inf, -math.inf, math.nan, None])
    assert_evaluates_to(spark, numbers.to_decimal_or_fail("value"), cases, "double")


def test_to_decimal_raises_on_finite_overflow(spark):
    with pytest.raises(PySparkException, match="does not fit"):
        evaluate_expression(
            spark, numbers.to_decimal_or_fail("value"), [1e15], "double"
        )


def test_try_round_to_integer(spark):
    cases = {2.5: 3, -2.5: -3, 0.49999999999999994: 0, 2147483647.4: 2**31 - 1}
    cases |= dict.fromkeys([2147483647.5, math.nan, math.inf])
    assert_evaluates_to(spark, numbers.try_round_to_integer("value"), cases, "double")


def test_try_lossless_integer(spark):
    cases = {"07": 7, "73.0": 73, "9223372036854775807": 2**63 - 1}
    cases |= dict.fromkeys(["73.5", "", "7A", "1e-30", "9223372036854775808", "NaN"])
    assert_evaluates_to(spark, numbers.try_lossless_integer("value", "bigint"), cases)


def test_first_non_null_value_keeps_zero_and_skips_null(spark):
    stats_map = json.parse_trusted("value", "map<string,double>")
    cases = {'{"SO": 0, "B_SO": 9}': 0, '{"SO": null, "K": 4}': 4, '{"so": 1}': None}
    assert_evaluates_to(
        spark, numbers.first_non_null_value(stats_map, ["SO", "B_SO", "K"]), cases
    )


def test_parse_score(spark):
    cases = {"6-03-1": {"wins": 6, "losses": 3, "ties": 1}}
    cases |= dict.fromkeys(["6-3", "6-3-1 ", "6-3-1\n", "1000-0-0", "٦-3-1", None])
    assert_evaluates_to(spark, numbers.parse_score("value"), cases)


def test_iso_timestamps_are_converted_to_utc(spark):
    cases = {
        "2026-04-07": datetime(2026, 4, 7),
        "20260407": datetime(2026, 4, 7),
        "2026-04-07T10:15:30.25Z": datetime(2026, 4, 7, 10, 15, 30, 250000),
        "2026-04-07 23:30-01:45": datetime(2026, 4, 8, 1, 15),
        "20260407T001530,1234567+01": datetime(2026, 4, 6, 23, 15, 30, 123456),
    }
    cases |= dict.fromkeys(
        ["2026", "2026-02-30", "20260230", "04/07/2026", "today", "", None]
    )
    assert_evaluates_to(spark, dates.try_iso_timestamp("value"), cases)


def test_timestamp_literal_converts_aware_datetimes_to_utc():
    aware_datetime = datetime(2026, 1, 1, 2, tzinfo=timezone(timedelta(hours=2)))
    assert dates.timestamp_literal(aware_datetime) == dates.timestamp_literal(
        datetime(2026, 1, 1, tzinfo=UTC)
    )


def test_age_increments_on_birthday(spark):
    cases = {date(2000, 2, 28): 26, date(2000, 2, 29): 25, date(2026, 2, 28): 0}
    cases |= dict.fromkeys([date(2026, 3, 1), None])
    assert_evaluates_to(spark, dates.age_on("value", date(2026, 2, 28)), cases, "date")


def test_strip_removes_only_unicode_whitespace(spark):
    spaced = f"a{' ' * 200_000}b"
    cases = {
        "\t\u00a0a b\u3000\n": "a b",
        " ": "",
        "\u200ba": "\u200ba",
        f"{spaced} ": spaced,
    }
    assert_evaluates_to(spark, text.strip("value"), cases)


def test_split_csv_line(spark):
    long_cell = 'x"' * 50_000
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        'a"b,"open,end': ['a"b', "open,end"],
        '"' + long_cell.replace('"', '""') + '",z': [long_cell, "z"],
    }
    assert_evaluates_to(spark, text.split_csv_line("value"), cases)


def test_json_validity_is_independent_of_envelope_and_requested_keys(spark):
    cases = {'{"a": 1}],"closed":true} junk': None, '{"a": 1}],"seal":1} junk': None}
    cases['{"a": 1, "b": {"c": "text"}}'] = {"a": 1.0, "b": None}
    assert_evaluates_to(
        spark,
        json.parse_strict("value", {"a": "double", "b": "map<string,double>"}),
        cases,
    )


def test_parse_strict_accepts_only_a_single_complete_object(spark):
    cases = {' {"a": Infinity, "b": [NaN]}\n': {"a": math.inf}, "{}": {"a": None}}
    assert_evaluates_to(
        spark,
        json.parse_strict("value", {"a": "double"}),
        cases | dict.fromkeys(MALFORMED_DOCUMENTS),
    )


def test_extract_raw_values_preserves_json_for_all_types(spark):
    values = [{"a": [1.0, None]}, [], 7, False, "text", "7", '{"a": 1}', ""]
    raw_values = json.extract_raw_values("value", "parsed", [["blob"]])
    expression = bind(
        "parsed", json.parse_trusted("value", {"blob": "string"}), f"{raw_values}[0]"
    )
    results = evaluate_expression(
        spark, expression, [standard_json.dumps({"blob": value}) for value in values]
    )
    assert repr([standard_json.loads(result) for result in results]) == repr(values)


def test_default_applies_only_to_absent_keys(spark):
    wins = json.parse_trusted("value", {"wins": "variant"}) + ".wins"
    cases = {"{}": 0, '{"wins": null}': None, '{"wins": 3}': 3}
    assert_evaluates_to(spark, json.default_if_absent(wins, "int", "0"), cases)


def test_parse_object_lists_accepts_object_or_array(spark):
    cases = {
        '{"a":1}': [{"a": "1"}],
        '[null,{"a":null}]': [None, {"a": None}],
        None: [],
    }
    assert_evaluates_to(
        spark, json.parse_object_lists(["'{}'", "value"]) + "[1]", cases
    )


def test_object_keys_handles_non_finite_numbers(spark):
    assert_evaluates_to(
        spark, json.object_keys("value"), {'{"b": {"c": NaN}, "a": null}': ["b", "a"]}
    )


def test_literal_escapes_quotes_and_backslashes(spark):
    unescaped = "it's \\' OR 1=1 --\n"
    assert_evaluates_to(spark, literal(unescaped), {"": unescaped})


def test_merge_shapes_merges_fields_and_rejects_type_conflicts():
    assert json.merge_shapes({"a": [{"b": "int"}]}, {"a": [{"c": "int"}]}) == {
        "a": [{"b": "int", "c": "int"}]
    }
    with pytest.raises(ValueError, match="cannot be read both"):
        json.merge_shapes({"a": "int"}, {"a": "string"})
