"""Enrich players with a second provider's ids and match that provider's unlinked records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fieldhouse.functions.sql import array_of, literals, struct_of
from fieldhouse.functions.text import ascii_lower
from fieldhouse.operators.joins import lookup
from fieldhouse.shredding.documents import Section, parse_readable_documents

# Provider keys mapped to the target fields they overwrite, even when the new value is null.
_OVERWRITE_FIELDS = {
    "playerid": "id_fangraphs",
    "xmlbam_id": "id_xmlbam",
    "slug": "slug_fangraphs",
    "stats_api": "fangraphs_api_route",
}
# Provider keys mapped to target fields that are updated only if null or empty.
_FILL_IF_MISSING_FIELDS = {"name": "name_nonascii", "ascii_name": "name_ascii"}

MATCH_RULES = ("xmlbam", "provider_id", "name_team")


def _wrap_if_present(key: str) -> str:
    """Wrap a key's nullable value in a struct, or return null if the key is missing."""
    value = f"try_cast(parsed.{key} AS {'bigint' if key == 'xmlbam_id' else 'string'})"
    return f"IF(parsed.{key} IS NULL, NULL, {struct_of({'value': value})})"


_LINK = Section({"id_espn": "bigint"})
_UPDATES = Section(
    dict.fromkeys([*_OVERWRITE_FIELDS, *_FILL_IF_MISSING_FIELDS], "variant"),
    {
        f"new_{field}": _wrap_if_present(key)
        for key, field in (_OVERWRITE_FIELDS | _FILL_IF_MISSING_FIELDS).items()
    },
)
_MATCH_KEYS = Section(
    {
        "xmlbam_id": "bigint",
        "playerid": "string",
        "ascii_name": "string",
        "team": "string",
    }
)


def enrich_players(players: DataFrame, crosswalk_feed: DataFrame) -> DataFrame:
    """Apply each player's crosswalk records in delivery order.

    The updates reduce to one aggregation per player: overwrite fields take the latest value, and
    fill-if-missing fields take the first non-empty value, falling back to the latest.
    """

    def latest_value(field: str) -> str:
        return (
            f"max_by(new_{field}, delivery_id) FILTER (WHERE new_{field} IS NOT NULL)"
        )

    def first_non_empty_value(field: str) -> str:
        return (
            f"min_by(new_{field}, delivery_id) FILTER (WHERE new_{field}.value <> '')"
        )

    agg_exprs = {field: latest_value(field) for field in _OVERWRITE_FIELDS.values()}
    agg_exprs |= {
        field: f"coalesce({first_non_empty_value(field)}, {latest_value(field)})"
        for field in _FILL_IF_MISSING_FIELDS.values()
    }
    updates = (
        parse_readable_documents(crosswalk_feed, _LINK, _UPDATES)
        .filter("id_espn IS NOT NULL")
        .select("delivery_id", "id_espn", *_UPDATES.outputs)
        .distinct()
        .groupBy("id_espn")
        .agg(
            expr("count(*) AS docs_applied"),
            *(
                expr(f"{agg_expr} AS new_{field}")
                for field, agg_expr in agg_exprs.items()
            ),
        )
    )
    return lookup(players, updates, "id_espn", "left").selectExpr(
        "delivery_id",
        "id_espn",
        "name",
        *(
            f"IF(new_{field} IS NULL, {field}, new_{field}.value) AS {field}"
            for field in _OVERWRITE_FIELDS.values()
        ),
        *(
            f"IF(new_{field} IS NULL OR {field} <> '', {field}, new_{field}.value) AS {field}"
            for field in _FILL_IF_MISSING_FIELDS.values()
        ),
        "coalesce(docs_applied, 0) AS docs_applied",
    )


def match_unlinked(players: DataFrame, crosswalk_feed: DataFrame) -> DataFrame:
    """Match each record without `id_espn` to a player, using the first rule with a unique match.

    Players are aggregated by match key before the join, so a common name cannot cause fan-out.
    """
    join_keys = ["rule", "value", "qualifier"]
    candidates = (
        players.selectExpr(
            "id_espn",
            _explode_match_keys("id_xmlbam", "id_fangraphs", "name_ascii", "pro_team"),
        )
        .filter("value <> '' AND qualifier <> ''")
        .groupBy(*join_keys)
        .agg(expr("count(*) AS players"), expr("min(id_espn) AS id_espn"))
    )
    matched_by = f"""CASE
        WHEN rule IS NOT NULL THEN array({literals(MATCH_RULES)})[rule]
        WHEN players > 1 THEN 'ambiguous' ELSE 'none' END"""
    return (
        parse_readable_documents(crosswalk_feed, _LINK, _MATCH_KEYS)
        .filter("id_espn IS NULL")
        .selectExpr("delivery_id", _explode_match_keys(*_MATCH_KEYS.keys))
        .transform(lookup, candidates, join_keys, "left")
        .groupBy("delivery_id")
        .agg(
            expr("min_by(id_espn, rule) FILTER (WHERE players = 1) AS id_espn"),
            expr("min(rule) FILTER (WHERE players = 1) AS rule"),
            expr("max(players) AS players"),
        )
        .selectExpr("delivery_id", "id_espn", f"{matched_by} AS matched_by")
    )


def _explode_match_keys(xmlbam_id: str, provider_id: str, name: str, team: str) -> str:
    """Generate one match key row per entry in `MATCH_RULES`. Only names need a qualifier."""
    pairs = (
        (f"string({xmlbam_id})", "'any'"),
        (provider_id, "'any'"),
        (ascii_lower(name), team),
    )
    match_keys = (
        struct_of({"rule": str(rule_index), "value": value, "qualifier": qualifier})
        for rule_index, (value, qualifier) in enumerate(pairs)
    )
    return f"inline({array_of(match_keys)})"
