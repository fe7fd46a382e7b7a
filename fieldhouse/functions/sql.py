"""Quoting and small building blocks for Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Build an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def literals(values: Iterable[str]) -> str:
    """Build comma-separated string literals for `IN (...)` or `array(...)`."""
    return ", ".join(literal(value) for value in values)


def array_of(exprs: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(exprs)})"


def struct_of(fields: Mapping[str, str]) -> str:
    """Build a struct from a mapping of field names to expressions."""
    pairs = ", ".join(f"{literal(name)}, {expr}" for name, expr in fields.items())
    return f"named_struct({pairs})"


def row_of(columns: Iterable[str]) -> str:
    """Build a struct from the named columns."""
    return struct_of({name: quoted(name) for name in columns})


def alias_exprs(columns: Mapping[str, str]) -> list[str]:
    """Return `expression AS name` for each entry."""
    return [f"{expr} AS {quoted(name)}" for name, expr in columns.items()]


def exclusive_prefix_sums(sizes: str) -> str:
    """Return, for each element of an array of sizes, the sum of the preceding elements.

    `aggregate` would copy its accumulated array at every step. This instead expands each size into
    a sequence and derives the sums from the sequences' start offsets in a single pass.
    """
    sequences = f"flatten(transform({sizes}, size -> sequence(0, size)))"
    start_offsets = f"array_compact(transform({sequences}, (step, spot) -> IF(step = 0, spot, NULL)))"
    return f"transform({start_offsets}, (spot, earlier) -> spot - earlier)"


def bind(name: str, value: str, body: str) -> str:
    """Build a let binding: evaluate `value` once and make it available to `body` as `name`.

    Uses `aggregate` over an empty array, since `transform` would deep-copy the result.
    """
    return f"aggregate(array(), {value}, (bound, unused) -> bound, {name} -> {body})"
