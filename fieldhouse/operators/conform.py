"""Cast input rows to a table's schema and record every validation rule they violate."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fieldhouse.errors import SchemaMismatchError
from fieldhouse.functions import dates, numbers
from fieldhouse.functions.sql import array_of, literal, quoted, struct_of
from fieldhouse.model.spec import Field, Table

VIOLATIONS = "violations"
VIOLATIONS_TYPE = "array<struct<column_name:string,rule_name:string,value:string>>"
IS_INVALID = f"size({VIOLATIONS}) > 0"
IS_VALID = f"size({VIOLATIONS}) = 0"

_INTEGER_TYPES = ("int", "bigint")


class Check(NamedTuple):
    """A validation check in SQL: the failure condition (`when`) and violation struct (`entry`)."""

    when: str
    entry: str


def cast_and_validate(
    df: DataFrame, table: Table, carry: Sequence[str] = ()
) -> DataFrame:
    """Cast `df` to the table's schema and add `violations`, passing the `carry` columns through.

    No row is dropped and no value raises an error. Invalid values are listed in `violations` as
    missing, too_long, out_of_range, bad_date or bad_number. Columns missing from `df` take their
    declared default; unexpected columns raise `SchemaMismatchError`.
    """
    source_types = dict(df.dtypes)
    unknown_columns = sorted(set(source_types) - set(table.columns) - set(carry))
    if unknown_columns:
        raise SchemaMismatchError(
            f"{table.name} has no column {', '.join(unknown_columns)}"
        )

    select_exprs, checks = [], []
    for field in table.fields:
        if field.name in source_types:
            raw_sql = quoted(field.name)
            value_sql, rules = _build_cast(
                raw_sql, source_types[field.name], field.type
            )
        else:
            raw_sql = value_sql = f"CAST({field.default or 'NULL'} AS {field.type})"
            rules = {}
        rules |= _build_field_rules(raw_sql, field)
        select_exprs.append(f"{value_sql} AS {quoted(field.name)}")
        checks += [
            build_check(field.name, rule, raw_sql, when=condition)
            for rule, condition in rules.items()
        ]
    return with_pushdown_barrier(
        df.selectExpr(
            *carry, *select_exprs, f"{violations_array_sql(checks)} AS {VIOLATIONS}"
        )
    )


def with_pushdown_barrier(validated_df: DataFrame) -> DataFrame:
    """Block predicate pushdown through `violations` so that it is computed only once.

    Spark would otherwise inline all checks into a downstream filter and then infer a variant of
    it for each combination of the columns involved, which takes exponential time and memory.
    """
    return validated_df.withColumn(VIOLATIONS, expr(f"explode(array({VIOLATIONS}))"))


def build_check(column: str, rule: str, value_sql: str, when: str) -> Check:
    """Build a check for `violations_array_sql` that reports a violation if `when` is true."""
    entry = {
        "column_name": literal(column),
        "rule_name": literal(rule),
        "value": f"string({value_sql})",
    }
    return Check(when, struct_of(entry))


def violations_array_sql(checks: Sequence[Check]) -> str:
    """Return SQL for an array with one violation per failed check.

    `array_compact` also disables whole-stage code generation for the projection. This is intended:
    a wide table would otherwise produce one method too large to JIT-compile, and run far slower.
    Spark interprets the expressions inside it, so they are evaluated only for invalid rows.
    """
    empty_array = f"CAST(array() AS {VIOLATIONS_TYPE})"
    if not checks:
        return empty_array
    any_failed = " OR ".join(f"({check.when})" for check in checks)
    entries = array_of(f"IF({check.when}, {check.entry}, NULL)" for check in checks)
    return f"IF({any_failed}, array_compact({entries}), {empty_array})"


def _build_field_rules(raw_sql: str, field: Field) -> dict[str, str]:
    rules = {}
    if field.required:
        rules["missing"] = f"{raw_sql} IS NULL"
    if field.max_length is not None:
        rules["too_long"] = f"length({raw_sql}) > {field.max_length}"
    return rules


def _build_cast(
    raw_sql: str, source_type: str, target_type: str
) -> tuple[str, dict[str, str]]:
    """Return the cast expression and the failure condition of each rule the cast can violate."""
    if source_type == target_type:
        return raw_sql, {}
    cast_sql = f"try_cast({raw_sql} AS {target_type})"
    if source_type != "string":
        value_sql = (
            numbers.try_round_to_integer(raw_sql, target_type)
            if target_type in _INTEGER_TYPES
            else cast_sql
        )
        return value_sql, {
            "out_of_range": f"{raw_sql} IS NOT NULL AND {value_sql} IS NULL"
        }
    if target_type in _INTEGER_TYPES:
        is_integer = numbers.is_integer_text(raw_sql)
        return cast_sql, {
            "bad_number": f"NOT {is_integer}",
            "out_of_range": f"{is_integer} AND {cast_sql} IS NULL",
        }
    if target_type == "double":
        return cast_sql, {"bad_number": f"NOT {numbers.is_number_text(raw_sql)}"}
    if target_type == "date":
        value_sql = dates.try_date(raw_sql)
        return value_sql, {"bad_date": f"{raw_sql} IS NOT NULL AND {value_sql} IS NULL"}
    raise SchemaMismatchError(
        f"{raw_sql} is offered as text, which cannot be loaded as {target_type}"
    )
