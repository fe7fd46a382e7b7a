"""Numeric functions. They behave the same with ANSI mode on or off."""

from __future__ import annotations

from collections.abc import Iterable

from fieldhouse.functions.sql import literal, struct_of
from fieldhouse.functions.text import full_match

EXACT_TYPE = "decimal(18,3)"
INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_SCORE_PATTERN = r"[0-9]{1,3}-[0-9]{1,3}-[0-9]{1,3}"


def is_finite(number: str) -> str:
    """Check that a number is neither infinite nor NaN, which Spark orders above infinity."""
    return f"(abs({number}) < double('inf'))"


def finite_or_null(number: str) -> str:
    """Return the number, or null if it is NaN or infinite."""
    return f"IF({is_finite(number)}, {number}, NULL)"


def finite_columns(*names: str) -> list[str]:
    """Apply `finite_or_null` to each column, preserving its name."""
    return [f"{finite_or_null(name)} AS {name}" for name in names]


def try_decimal(number: str, decimal_type: str) -> str:
    """Cast to a decimal, returning null on overflow.

    Rounds the number's shortest decimal representation half away from zero.
    """
    return f"try_cast({number} AS {decimal_type})"


def to_decimal_or_fail(number: str, decimal_type: str = EXACT_TYPE) -> str:
    """Cast like `try_decimal`, but fail the job if a finite number overflows."""
    message = f"concat({number}, {literal(f' does not fit {decimal_type}')})"
    overflow_error = f"IF({is_finite(number)}, raise_error({message}), NULL)"
    return f"coalesce({try_decimal(number, decimal_type)}, {overflow_error})"


def try_round_to_integer(number: str, integer_type: str = "int") -> str:
    """Round half away from zero to an integer, returning null on overflow.

    `round` converts through a decimal string, so it is skipped for numbers that are already whole.
    """
    return f"try_cast(IF({number} = rint({number}), {number}, round({number})) AS {integer_type})"


def is_integer_text(text: str) -> str:
    """Check whether a string is an integer of any size, ignoring surrounding spaces."""
    return full_match(text, f" *{INTEGER_PATTERN} *")


def is_number_text(text: str) -> str:
    """Check whether a string is a decimal, `nan`, `inf` or `-inf`, ignoring surrounding spaces."""
    return full_match(text, f" *(?:{DECIMAL_PATTERN}|nan|-?inf) *")


def try_lossless_integer(text: str, integer_type: str) -> str:
    """Cast a decimal string to an integer if lossless: '07' and '7.0' give 7, '7.5' gives null."""
    as_decimal = f"try_cast({text} AS decimal(38,18))"
    as_integer = f"try_cast({as_decimal} AS {integer_type})"
    is_lossless = f"{as_integer} = {as_decimal} AND double({as_integer}) = try_cast({text} AS double)"
    return (
        f"IF({full_match(text, DECIMAL_PATTERN)} AND {is_lossless}, {as_integer}, NULL)"
    )


def first_non_null_value(map_expr: str, keys: Iterable[str]) -> str:
    """Return the first non-null map value for the given keys. Zero is not treated as missing."""
    lookups = [f"{map_expr}[{literal(key)}]" for key in keys]
    return lookups[0] if len(lookups) == 1 else f"coalesce({', '.join(lookups)})"


def is_score(text: str) -> str:
    """Check whether the entire string is a category wins-losses-ties score such as '6-3-1'."""
    return full_match(text, _SCORE_PATTERN)


def parse_score(text: str) -> str:
    """Parse a score into a struct of `wins`, `losses` and `ties`, or null if malformed."""
    fields = {
        name: f"try_cast(split_part({text}, '-', {position}) AS bigint)"
        for position, name in enumerate(("wins", "losses", "ties"), start=1)
    }
    return f"IF({is_score(text)}, {struct_of(fields)}, NULL)"
