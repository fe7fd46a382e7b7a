"""Extract biographies, stat lines, projection blobs and valuations from player documents."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame

from fieldhouse.functions import json
from fieldhouse.functions.numbers import first_non_null_value
from fieldhouse.functions.sql import (
    alias_exprs,
    array_of,
    bind,
    literal,
    literals,
    struct_of,
)
from fieldhouse.model import tables
from fieldhouse.model.vocabulary import (
    BATTING_SPEC,
    PITCHING_SPEC,
    PROJECTION_PERIODS,
    STAT_PERIODS,
    StatSpec,
)
from fieldhouse.shredding.documents import (
    DELIVERY_COLUMNS,
    LINEAGE_COLUMNS,
    Section,
    Shredder,
    get_key_shapes,
    parse_readable_documents,
)
from fieldhouse.sources.feeds import PLAYER_FEED

# Maps lowercase `player_type` marker values to canonical player types.
_PLAYER_TYPE_BY_MARKER = {"batter": "batter", "hitter": "batter", "pitcher": "pitcher"}
# Paths under `stats` to check, in order, for keys that identify the player type.
_PROBED_PATHS = [
    *(path for path in STAT_PERIODS if path[0] == "espn"),
    *(path for path in PROJECTION_PERIODS if path[0] == "fangraphs"),
    *(path for path in STAT_PERIODS if path[0] == "savant"),
]
_NUMERIC_MAP_TYPE = "map<string,double>"
_VALUATION_KEYS = ("primary_position", "tier", "total_z", "total_dollars")


def _build_stats_shape(paths: Iterable[tuple[str, str]]) -> dict:
    shapes_by_source: dict[str, dict[str, str]] = {}
    for source, key in paths:
        is_stat_block = (source, key) in STAT_PERIODS
        shapes_by_source.setdefault(source, {})[key] = (
            _NUMERIC_MAP_TYPE if is_stat_block else "string"
        )
    return {"stats": shapes_by_source}


def _raw_json_expr(paths: Iterable[tuple[str, str]]) -> str:
    return json.extract_raw_values(
        "doc", "parsed", [("stats", *path) for path in paths]
    )


def _routing_expr() -> str:
    """Build a struct expression of `player_type` and `decided_by` from the first matching rule."""

    def build_result_expr(player_type: str, decided_by: str) -> str:
        return struct_of(
            {"player_type": literal(player_type), "decided_by": literal(decided_by)}
        )

    def build_probe_expr(path: tuple[str, str]) -> str:
        dotted_path = ".".join(path)
        if path in STAT_PERIODS:
            keys_expr = f"map_keys(parsed.stats.{dotted_path})"
        else:
            keys_expr = f"json_object_keys({_raw_json_expr([path])}[0])"
        cases = " ".join(
            f"WHEN arrays_overlap(keys, array({literals(spec.telling_keys)}))"
            f" THEN {build_result_expr(spec.player_type, dotted_path)}"
            for spec in (BATTING_SPEC, PITCHING_SPEC)
        )
        return bind("keys", keys_expr, f"CASE {cases} END")

    marker_cases = " ".join(
        f"WHEN {literal(marker)} THEN {build_result_expr(player_type, 'marker')}"
        for marker, player_type in _PLAYER_TYPE_BY_MARKER.items()
    )
    rule_exprs = [
        f"CASE lower(parsed.player_type) {marker_cases} END",
        *map(build_probe_expr, _PROBED_PATHS),
        build_result_expr(PITCHING_SPEC.player_type, "default"),
    ]
    return f"coalesce({', '.join(rule_exprs)})"


def _valuation_entries_expr() -> str:
    """Build SQL for non-empty `valuations` entries in document order. A JSON array yields none."""
    shape = {
        **get_key_shapes(tables.VALUATIONS, _VALUATION_KEYS),
        "z_scores": _NUMERIC_MAP_TYPE,
        "dollar_values": _NUMERIC_MAP_TYPE,
    }
    raw_entries_expr = (
        f"map_entries({json.parse_trusted('parsed.valuations', 'map<string,string>')})"
    )
    entry_expr = struct_of(
        {"valuation_type": "item.key", "entry": json.parse_trusted("item.value", shape)}
    )
    return f"transform(filter({raw_entries_expr}, item -> {json.has_content('item.value')}), item -> {entry_expr})"


PLAYER_ID = Section({"id_espn": "bigint"})
BIOGRAPHY = Section(get_key_shapes(tables.PLAYERS, tables.PLAYERS.columns))
ROUTING = Section(
    {"player_type": "string", **_build_stats_shape(_PROBED_PATHS)},
    {"routing": _routing_expr()},
)
STAT_BLOCKS = Section(
    _build_stats_shape(STAT_PERIODS),
    {
        "stat_blocks": array_of(
            f"parsed.stats.{source}.{key}" for source, key in STAT_PERIODS
        )
    },
)
BLOBS = Section(
    _build_stats_shape(PROJECTION_PERIODS),
    {"blobs": _raw_json_expr(PROJECTION_PERIODS)},
)
VALUATIONS = Section(
    {"valuations": "string"}, {"valuations": _valuation_entries_expr()}
)
STAT_SECTIONS = (PLAYER_ID, ROUTING, STAT_BLOCKS)


def classify(player_feed: DataFrame) -> DataFrame:
    """Classify each readable document as batter or pitcher and report which rule matched."""
    documents = parse_readable_documents(player_feed, PLAYER_ID, ROUTING)
    return documents.select("delivery_id", "id_espn", "routing.*")


def stat_blocks(documents: DataFrame) -> DataFrame:
    """Return one row per non-empty stat `block`, with its `player_type` and `stat_period`."""
    return (
        documents.selectExpr(
            *DELIVERY_COLUMNS,
            "id_espn AS player_id",
            "routing.player_type",
            "posexplode(stat_blocks) AS (place, block)",
        )
        .filter("size(block) > 0")
        .selectExpr(
            "*", f"array({literals(STAT_PERIODS.values())})[place] AS stat_period"
        )
    )


def _extract_biographies(documents: DataFrame, _season: int) -> DataFrame:
    return documents.selectExpr(
        *DELIVERY_COLUMNS, "0 AS place", *tables.PLAYERS.columns
    )


def _extract_stat_lines(
    sheet: StatSpec, documents: DataFrame, season: int
) -> DataFrame:
    stat_exprs = {
        stat: first_non_null_value("block", sheet.keys_of(stat)) for stat in sheet.stats
    }
    return (
        stat_blocks(documents)
        .filter(f"player_type = {literal(sheet.player_type)}")
        .selectExpr(
            *LINEAGE_COLUMNS,
            "player_id",
            f"{season} AS season_id",
            "stat_period",
            *alias_exprs(stat_exprs),
        )
    )


def _extract_projections(documents: DataFrame, season: int) -> DataFrame:
    sources = literals(source for source, _ in PROJECTION_PERIODS)
    return (
        documents.selectExpr(
            *DELIVERY_COLUMNS,
            "id_espn AS player_id",
            f"{season} AS season_id",
            "IF(routing.player_type = 'batter', 'hitter', 'pitcher') AS player_type",
            "posexplode(blobs) AS (place, projections)",
        )
        .filter(json.has_content("projections"))
        .selectExpr(
            "*",
            f"array({sources})[place] AS projection_source",
            f"array({literals(PROJECTION_PERIODS.values())})[place] AS projection_period",
        )
    )


def _extract_valuations(documents: DataFrame, season: int) -> DataFrame:
    return documents.selectExpr(
        *DELIVERY_COLUMNS, "id_espn", "posexplode(valuations) AS (place, valuation)"
    ).selectExpr(
        *LINEAGE_COLUMNS,
        "id_espn AS player_id",
        f"{season} AS season_id",
        "valuation.valuation_type",
        *(f"valuation.entry.{key}" for key in _VALUATION_KEYS),
    )


def _extract_valuation_details(documents: DataFrame, season: int) -> DataFrame:
    """Return one row per z-score with its parent's natural key; `valuation_id` is added later."""
    detail_expr = struct_of(
        {
            "primary_position": "valuation.entry.primary_position",
            "valuation_type": "valuation.valuation_type",
            "stat_category": "z.key",
            "z_score": "z.value",
            "dollar_value": "valuation.entry.dollar_values[z.key]",
        }
    )
    z_scores_expr = "coalesce(map_entries(valuation.entry.z_scores), array())"
    details_expr = f"flatten(transform(valuations, valuation -> transform({z_scores_expr}, z -> {detail_expr})))"
    return documents.selectExpr(
        *DELIVERY_COLUMNS, "id_espn", f"posexplode({details_expr}) AS (place, detail)"
    ).selectExpr(
        *LINEAGE_COLUMNS, "id_espn AS player_id", f"{season} AS season_id", "detail.*"
    )


def _extract_player_ids(documents: DataFrame) -> DataFrame:
    return documents.selectExpr("id_espn AS player_id")


_player_fact_shredder = partial(Shredder, fan_out=3, references=_extract_player_ids)
_VALUATION_SECTIONS = (PLAYER_ID, VALUATIONS)
SHREDDERS = (
    Shredder(tables.PLAYERS, PLAYER_FEED, (BIOGRAPHY,), _extract_biographies),
    *(
        _player_fact_shredder(
            table, PLAYER_FEED, STAT_SECTIONS, partial(_extract_stat_lines, spec)
        )
        for table, spec in tables.STAT_SPECS.items()
    ),
    _player_fact_shredder(
        tables.PROJECTIONS,
        PLAYER_FEED,
        (PLAYER_ID, ROUTING, BLOBS),
        _extract_projections,
    ),
    _player_fact_shredder(
        tables.VALUATIONS, PLAYER_FEED, _VALUATION_SECTIONS, _extract_valuations
    ),
    _player_fact_shredder(
        tables.VALUATION_DETAILS,
        PLAYER_FEED,
        _VALUATION_SECTIONS,
        _extract_valuation_details,
        fan_out=12,
    ),
)
