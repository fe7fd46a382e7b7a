"""Extract settings and scoring categories from league summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fieldhouse.functions import json
from fieldhouse.functions.sql import struct_of
from fieldhouse.model.tables import LEAGUES, SCORING_CATEGORIES
from fieldhouse.shredding.documents import (
    DELIVERY_COLUMNS,
    LINEAGE_COLUMNS,
    Section,
    Shredder,
    get_key_shapes,
    build_key_exprs,
)
from fieldhouse.sources.feeds import LEAGUE_FEED

_SCALAR_KEYS = (
    "league_id",
    "season_id",
    "league_name",
    "scoring_period_id",
    "num_teams",
    "acquisition_budget",
    "draft_auction_budget",
)
_START_LIMIT_KEYS = ("stat_id", "min", "max_per_scoring_period", "max_per_matchup")

SETTINGS = Section(
    {
        **get_key_shapes(LEAGUES, _SCALAR_KEYS),
        "games_started_limits": dict.fromkeys(_START_LIMIT_KEYS, "double"),
    }
)
ROSTER_SETTINGS = Section(
    {"roster_settings": "string"},
    {
        "roster_settings": f"{json.extract_raw_values('doc', 'parsed', [['roster_settings']])}[0]"
    },
)
CATEGORIES = Section(
    {
        "league_id": "bigint",
        "scoring_categories": (
            "map<string,array<struct<stat_id:double,name:string,is_reverse:variant>>>"
        ),
    }
)
KNOWN_KEYS = frozenset({*SETTINGS.keys, *ROSTER_SETTINGS.keys, *CATEGORIES.keys})


def _extract_leagues(documents: DataFrame, _season: int) -> DataFrame:
    limit_exprs = (
        f"games_started_limits.{key} AS gsl_{key}" for key in _START_LIMIT_KEYS
    )
    return documents.selectExpr(
        *DELIVERY_COLUMNS, "0 AS place", *_SCALAR_KEYS, "roster_settings", *limit_exprs
    )


def _extract_scoring_categories(documents: DataFrame, _season: int) -> DataFrame:
    category_expr = struct_of(
        {"stat_type": "list.key", "sort_order": "index", "category": "category"}
    )
    categories_expr = f"""flatten(transform(
        map_entries(scoring_categories),
        list -> transform(coalesce(list.value, array()), (category, index) -> {category_expr})))"""
    return documents.selectExpr(
        *DELIVERY_COLUMNS,
        "league_id",
        f"posexplode({categories_expr}) AS (place, item)",
    ).selectExpr(
        *LINEAGE_COLUMNS,
        "league_id",
        "item.stat_type",
        "item.sort_order",
        "item.category.name AS stat_name",
        *build_key_exprs(
            SCORING_CATEGORIES, ("stat_id", "is_reverse"), inside="item.category"
        ),
    )


SHREDDERS = (
    Shredder(LEAGUES, LEAGUE_FEED, (SETTINGS, ROSTER_SETTINGS), _extract_leagues),
    Shredder(
        SCORING_CATEGORIES,
        LEAGUE_FEED,
        (CATEGORIES,),
        _extract_scoring_categories,
        fan_out=6,
    ),
)
