"""Parse the primary provider's biographies into typed, trimmed records and export them as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fieldhouse.functions import json, numbers, text
from fieldhouse.functions.sql import alias_exprs, row_of, struct_of
from fieldhouse.operators.conform import (
    IS_INVALID,
    VIOLATIONS,
    with_pushdown_barrier,
    build_check,
    violations_array_sql,
)
from fieldhouse.plans.quarantine import serialize_record_sql, write_with_quarantine
from fieldhouse.shredding.documents import Section, parse_documents
from fieldhouse.sources.warehouse import Warehouse

CANONICAL_PLAYERS = "canonical_players"

# Record fields in output order. All are strings except those in `_FIELD_TYPES`.
FIELDS = tuple(
    """id_espn id_fangraphs id_xmlbam name first_name last_name name_nonascii name_ascii
    display_name short_name nickname slug_espn slug_fangraphs fangraphs_api_route
    primary_position eligible_slots pro_team injury_status status injured active weight
    display_weight height display_height bats throws date_of_birth birth_place debut_year
    jersey headshot""".split()
)
_PLACE_TYPE = "struct<city:string,country:string>"
_FIELD_TYPES = {
    "id_espn": "bigint",
    "id_xmlbam": "bigint",
    "eligible_slots": "array<string>",
    "injured": "boolean",
    "active": "boolean",
    "weight": "double",
    "height": "int",
    "birth_place": _PLACE_TYPE,
    "debut_year": "int",
    "jersey": "int",
}
# The provider's key for each field. When present it takes precedence, even if its value is null.
_FIELD_ALIASES = {
    "id_espn": "id",
    "first_name": "firstName",
    "last_name": "lastName",
    "display_name": "displayName",
    "short_name": "shortName",
    "slug_espn": "slug",
    "primary_position": "primaryPosition",
    "eligible_slots": "eligibleSlots",
    "pro_team": "proTeam",
    "injury_status": "injuryStatus",
    "display_weight": "displayWeight",
    "display_height": "displayHeight",
    "date_of_birth": "dateOfBirth",
    "birth_place": "birthPlace",
    "debut_year": "debutYear",
}
_RAW_FIELDS = Section(
    dict.fromkeys([*FIELDS, *_FIELD_ALIASES.values()], "variant"),
    {
        name: f"coalesce(parsed.{_FIELD_ALIASES.get(name, name)}, parsed.{name})"
        for name in FIELDS
    },
)
_REJECTION_REASON_EXPR = f"""CASE
    WHEN NOT readable THEN 'unreadable' WHEN retired THEN 'retired' WHEN {IS_INVALID} THEN 'invalid'
    END"""


def canonical_players(bio_feed: DataFrame) -> DataFrame:
    """Return one cleaned record per parseable, valid document, excluding retired players."""
    return (
        _validate_biographies(bio_feed)
        .filter("reason IS NULL")
        .selectExpr("delivery_id", *FIELDS)
    )


def rejected_biographies(bio_feed: DataFrame) -> DataFrame:
    """Return the rejected documents, each with its rejection `reason` and invalid fields."""
    invalid_fields = f"{VIOLATIONS}.column_name AS invalid_fields"
    rejected = _validate_biographies(bio_feed).filter("reason IS NOT NULL")
    return rejected.selectExpr("delivery_id", "id_espn", "reason", invalid_fields)


def store_canonical_players(bio_feed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write and return the `canonical_players` table, quarantining rejected documents."""
    with warehouse.transaction() as transaction:
        write_with_quarantine(
            transaction,
            CANONICAL_PLAYERS,
            _validate_biographies(bio_feed),
            ["delivery_id", *FIELDS],
            reason="reason",
            record=f"IF(readable, {serialize_record_sql(FIELDS)}, unreadable_doc)",
        )
    return transaction[CANONICAL_PLAYERS]


def name_consistency(players: DataFrame) -> DataFrame:
    """Flag whether each record's full name contains both its first and last name."""
    name_columns = ("name", "first_name", "last_name")
    is_consistent = f"{text.contains_all(*name_columns)} AS consistent"
    return players.selectExpr("delivery_id", "id_espn", *name_columns, is_consistent)


def player_documents(players: DataFrame) -> DataFrame:
    """Serialize each record to JSON, omitting nulls and adding `fullName` if it has a name."""
    document = json.encode(row_of([*FIELDS, "fullName"]), keep_nulls=False)
    # Spark quotes non-finite numbers, but providers send them unquoted and consumers expect that.
    document = f"""regexp_replace({document}, '"weight":"([^"]+)"', '"weight":$1')"""
    return (
        players.selectExpr("*", "nullif(name, '') AS fullName")
        .selectExpr("delivery_id", "id_espn", f"{document} AS document", "fullName")
        .selectExpr(
            "delivery_id",
            "id_espn",
            "document",
            f"sort_array({json.object_keys('document')}) AS document_keys",
            "fullName AS full_name",
        )
    )


def _validate_biographies(bio_feed: DataFrame) -> DataFrame:
    """Parse every document into a record with its violations and rejection `reason`, if any."""
    cleaned_columns, checks = {}, []
    for name in FIELDS:
        cleaned_columns[name], is_invalid = _build_cleaning_exprs(
            name, _FIELD_TYPES.get(name, "string")
        )
        if is_invalid:
            checks.append(
                build_check(name, "invalid", f"to_json({name})", when=is_invalid)
            )
    validated = parse_documents(bio_feed, _RAW_FIELDS).selectExpr(
        "delivery_id",
        "readable",
        "unreadable_doc",
        "string(status) <=> 'retired' AS retired",
        f"{violations_array_sql(checks)} AS {VIOLATIONS}",
        *alias_exprs(cleaned_columns),
    )
    return with_pushdown_barrier(validated).selectExpr(
        "*", f"{_REJECTION_REASON_EXPR} AS reason"
    )


def _build_cleaning_exprs(column: str, data_type: str) -> tuple[str, str | None]:
    """Return a variant column's cleaning expression and its invalid-value condition, if any."""
    stripped = text.strip(f"string({column})")
    typed = f"try_cast({column} AS {data_type})"
    if data_type == "string":
        return stripped, None
    if data_type == "boolean":
        value = json.default_if_absent(column, data_type, "false")
        return value, f"{value} IS NULL"
    if data_type == "array<string>":
        items = json.default_if_absent(column, data_type, "array()")
        is_invalid = f"coalesce(exists({items}, item -> item IS NULL), true)"
        return f"transform({items}, item -> {text.strip('item')})", is_invalid
    if data_type == _PLACE_TYPE:
        place = struct_of(
            {field: text.strip(f"{typed}.{field}") for field in ("city", "country")}
        )
        value = f"IF({typed} IS NULL, NULL, {place})"
    elif data_type == "double":
        parsed_number = f"IF({text.full_match(stripped, numbers.DECIMAL_PATTERN)}, double({stripped}), NULL)"
        value = f"IF(schema_of_variant({column}) IN ('STRING', 'BOOLEAN'), {parsed_number}, {typed})"
    else:
        value = numbers.try_lossless_integer(stripped, data_type)
    # The provider sends an empty `jersey` string for a player who has no number.
    is_present = (
        f"string({column}) <> ''"
        if column == "jersey"
        else f"string({column}) IS NOT NULL"
    )
    return value, f"{is_present} AND {value} IS NULL"
