"""League schedules: matchups and each side's category results."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from fieldhouse.functions.sql import exclusive_prefix_sums, struct_of
from fieldhouse.model.tables import MATCHUP_CATEGORIES, MATCHUPS
from fieldhouse.shredding.documents import (
    DELIVERY_COLUMNS,
    LINEAGE_COLUMNS,
    Section,
    Shredder,
    get_key_shapes,
    build_key_exprs,
)
from fieldhouse.sources.feeds import SCHEDULE_FEED

_SIDES = ("team1", "team2")
_SCALAR_KEYS = (
    "matchup_id",
    "period_id",
    "is_playoff",
    "is_bye_week",
    "team1_id",
    "team1_score",
    "team2_id",
    "team2_score",
    "winner_id",
)
_GAMES_STARTED_SHAPE = {
    "value": "double",
    "limit_exceeded": "boolean",
    "exceeded_on_scoring_period": "double",
}
_RESULT_KEYS = ("category", "value", "result")

_MATCHUP_SHAPE = {
    **get_key_shapes(MATCHUPS, _SCALAR_KEYS),
    **{f"{side}_games_started": _GAMES_STARTED_SHAPE for side in _SIDES},
}
_MATCHUP_RESULTS_SHAPE = {
    **get_key_shapes(MATCHUPS, ("matchup_id", "is_bye_week", "team1_id", "team2_id")),
    **{
        f"{side}_categories": [get_key_shapes(MATCHUP_CATEGORIES, _RESULT_KEYS)]
        for side in _SIDES
    },
}

SCHEDULE = Section(
    {
        **get_key_shapes(MATCHUPS, ("league_id", "season_id")),
        "matchups": [_MATCHUP_SHAPE],
    }
)
RESULTS = Section({"matchups": [_MATCHUP_RESULTS_SHAPE]})
KNOWN_MATCHUP_KEYS = frozenset({*_MATCHUP_SHAPE, *_MATCHUP_RESULTS_SHAPE})


def _project_matchups_expr(keys: Iterable[str]) -> str:
    """The matchups with only these keys. Exploding the list itself would read all the others."""
    return f"arrays_zip({', '.join(f'matchups.{key}' for key in keys)})"


def _extract_matchups(documents: DataFrame, _season: int) -> DataFrame:
    starts = (
        f"matchup.{side}_games_started.{key} AS {side}_gs_{key}"
        for side in _SIDES
        for key in _GAMES_STARTED_SHAPE
    )
    each = f"posexplode({_project_matchups_expr(_MATCHUP_SHAPE)}) AS (place, matchup)"
    return documents.selectExpr(
        *DELIVERY_COLUMNS, "league_id", "season_id", each
    ).selectExpr(
        *LINEAGE_COLUMNS,
        "league_id",
        "season_id",
        *build_key_exprs(MATCHUPS, _SCALAR_KEYS, inside="matchup"),
        *starts,
    )


def _extract_matchup_categories(documents: DataFrame, _season: int) -> DataFrame:
    """Both sides' results in order. A bye has one placeholder row, whatever else it lists.

    Matchups are exploded before their results, so that compiled code builds each row.
    """
    is_bye = "try_cast(game.is_bye_week AS boolean)"
    bye = struct_of({"category": "'BYE'", "value": "double(NULL)", "result": "'BYE'"})
    first, second = (f"coalesce(game.{side}_categories, array())" for side in _SIDES)
    sizes = f"transform(games, game -> IF({is_bye}, 1, size({first}) + size({second})))"
    items = f"IF({is_bye}, array({bye}), concat({first}, {second}))"
    ids = (f"game.{key}_id" for key in ("matchup", *_SIDES))
    return (
        documents.selectExpr(
            *DELIVERY_COLUMNS,
            f"{_project_matchups_expr(_MATCHUP_RESULTS_SHAPE)} AS games",
        )
        .selectExpr(
            *DELIVERY_COLUMNS,
            f"inline(arrays_zip(games, {exclusive_prefix_sums(sizes)})) AS (game, earlier)",
        )
        .selectExpr("*", *ids, f"IF({is_bye}, 1, size({first})) AS of_first_side")
        .selectExpr("* EXCEPT (game)", f"posexplode({items}) AS (index, item)")
        .selectExpr(
            *DELIVERY_COLUMNS,
            "earlier + index AS place",
            "matchup_id",
            "IF(index < of_first_side, team1_id, team2_id) AS team_id",
            *(f"item.{key}" for key in _RESULT_KEYS),
        )
    )


def _extract_matchup_ids(documents: DataFrame) -> DataFrame:
    ids = ", ".join(f"matchups.{key}_id" for key in ("matchup", *_SIDES, "winner"))
    return documents.selectExpr("*", f"inline(arrays_zip({ids}))")


def _extract_category_ids(documents: DataFrame) -> DataFrame:
    teams = "explode(array(team1_id, team2_id)) AS team_id"
    return _extract_matchup_ids(documents).selectExpr("matchup_id", teams)


SHREDDERS = (
    Shredder(
        MATCHUPS,
        SCHEDULE_FEED,
        (SCHEDULE,),
        _extract_matchups,
        fan_out=50,
        references=_extract_matchup_ids,
    ),
    Shredder(
        MATCHUP_CATEGORIES,
        SCHEDULE_FEED,
        (RESULTS,),
        _extract_matchup_categories,
        fan_out=400,
        references=_extract_category_ids,
    ),
)
