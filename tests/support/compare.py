"""Helpers for building expected rows and comparing them with DataFrames."""

import json
import math
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Context, Decimal
from pathlib import Path

_HIGH_PRECISION_CONTEXT = Context(prec=400)


def local_path(uri):
    return Path(uri.removeprefix("file:"))


def collect(df):
    """Collect rows as dicts, converting nested structs recursively."""
    return [row.asDict(recursive=True) for row in df.collect()]


def flatten_rows(rows):
    """Flatten one level of struct fields into top-level columns."""
    return [
        {
            name: field_value
            for column, value in row.items()
            for name, field_value in (
                value if isinstance(value, dict) else {column: value}
            ).items()
        }
        for row in rows
    ]


def assert_same_rows(actual, expected, json_columns=(), width=None):
    """Assert that the rows are equal as multisets over the columns of `actual`.

    Doubles are compared to nine significant digits. Expected rows often include intermediate
    values, so `width` specifies how many columns `actual` must have.
    """
    actual = actual if isinstance(actual, list) else collect(actual)
    expected = list(expected)
    assert expected, "the sample gives this test nothing to compare"
    assert actual, f"no rows, but {len(expected)} expected"
    assert width in (
        None,
        len(actual[0]),
    ), f"{width} columns expected, not {list(actual[0])}"

    def to_multiset(rows):
        return Counter(
            tuple(
                (
                    name,
                    _normalize_value(
                        _decode_json(row[name]) if name in json_columns else row[name]
                    ),
                )
                for name in actual[0]
            )
            for row in rows
        )

    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    extra = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    assert not extra and not missing, (
        f"{len(extra)} unexpected, such as\n{extra[:2]}\n"
        f"{len(missing)} missing, such as\n{missing[:2]}"
    )


def group_by(rows, *columns):
    """Group rows into lists keyed by a column value, or by a tuple for multiple columns."""
    groups = defaultdict(list)
    for row in rows:
        key = tuple(row[column] for column in columns)
        groups[key[0] if len(key) == 1 else key].append(row)
    return groups


def index_by(rows, *columns):
    """Index rows by the given columns, which must form a unique key."""
    return {key: row for key, [row] in group_by(rows, *columns).items()}


def select_columns(row, columns):
    """Select columns from a row, given a space-separated string of names."""
    return {name: row[name] for name in columns.split()}


def finite_or_none(number):
    return number if number is not None and math.isfinite(number) else None


def round_decimal(number, scale=3, precision=38):
    """Round a number's shortest decimal representation half up to `scale` places.

    Return None if the number is null, is not finite or overflows `precision`.
    """
    if finite_or_none(number) is None:
        return None
    value = Decimal(str(number)).quantize(
        Decimal(10) ** -scale, ROUND_HALF_UP, _HIGH_PRECISION_CONTEXT
    )
    return value if abs(value) < 10 ** (precision - scale) else None


def total(values):
    """Sum the non-null values, or return None if there are none."""
    values = [value for value in values if value is not None]
    return sum(values) if values else None


def _decode_json(text):
    return None if text is None else ["json", json.loads(text)]


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(
            sorted(
                (key, _normalize_value(field_value))
                for key, field_value in value.items()
            )
        )
    if isinstance(value, list):
        return ("list", *map(_normalize_value, value))
    if isinstance(value, bool):
        return str(value)
    if isinstance(value, float):
        # A small bias keeps sums that differ in the last bit on the same side of a rounding boundary.
        return (
            "NaN"
            if math.isnan(value)
            else float(f"{round(value, 12) * (1 + 3e-11):.9g}")
        )
    return value
