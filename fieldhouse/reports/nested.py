"""Nested player, roster, league and matchup documents for downstream applications.

Stats and valuations are filtered to one season, by default the latest.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from fieldhouse.functions.numbers import finite_or_null, finite_columns
from fieldhouse.functions.sql import literal
from fieldhouse.model.tables import (
    BATTING,
    LEAGUES,
    MATCHUPS,
    PLAYERS,
    ROSTER_SLOTS,
    SCORING_CATEGORIES,
    TEAMS,
    VALUATIONS,
)
from fieldhouse.model.vocabulary import CURRENT_PERIOD
from fieldhouse.operators.joins import lookup
from fieldhouse.operators.nesting import Selection, select_nested, sorted_list_sql
from fieldhouse.operators.sequence import (
    with_group_row_number,
    top_n_per_group,
    top_n_rows,
)
from fieldhouse.reports.common import filter_tables_by_season
from fieldhouse.session import materialize
from fieldhouse.sources.copies import Tables

_IS_CURRENT = f"stat_period = {literal(CURRENT_PERIOD)}"
_CURRENT_BATTING = Selection(
    BATTING, finite_columns("AVG", "HR", "RBI", "SB"), where=_IS_CURRENT
)
_ALL_VALUATIONS = Selection(
    VALUATIONS,
    ["valuation_type", "primary_position", *finite_columns("total_dollars"), "tier"],
    order_by=["valuation_type", "primary_position"],
)
_PLAYER_SELECTION = Selection(
    PLAYERS,
    ["id_espn", "name", "primary_position", "pro_team"],
    include={"batting": _CURRENT_BATTING, "valuations": _ALL_VALUATIONS},
)

# Each league's top three teams, with their last two wins and top three sluggers by keeper value.
LEAGUE_HIGHLIGHTS = Selection(
    LEAGUES,
    ["league_id", "league_name"],
    include={
        "best_teams": Selection(
            TEAMS,
            ["team_id", "team_name", "win_percentage"],
            where="win_percentage IS NOT NULL",
            order_by=["win_percentage"],
            descending=["win_percentage"],
            limit=3,
            include={
                "latest_wins": Selection(
                    MATCHUPS,
                    ["period_id", "matchup_id"],
                    via="winner_id",
                    order_by=["period_id"],
                    descending=["period_id"],
                    limit=2,
                ),
                "sluggers": Selection(
                    ROSTER_SLOTS,
                    ["lineup_slot", "keeper_value"],
                    order_by=["keeper_value"],
                    descending=["keeper_value"],
                    limit=3,
                    include={
                        "player": Selection(
                            PLAYERS,
                            ["id_espn", "name"],
                            required=True,
                            include={
                                "batting": replace(
                                    _CURRENT_BATTING,
                                    where=f"{_IS_CURRENT} AND {finite_or_null('HR')} >= 10",
                                    required=True,
                                )
                            },
                        )
                    },
                ),
            },
        )
    },
)


def player_profiles(
    tables: Tables, season: int | None = None, where: str | None = None
) -> DataFrame:
    """Return each player with current batting stats, valuations and the teams that roster them.

    A widely owned player's team array grows with the number of leagues; use `player_roster_pages`
    for a paginated version.
    """
    slots = Selection(
        ROSTER_SLOTS,
        ["team_id", "season_id", "team_name"],
        order_by=["team_id", "season_id"],
    )
    include = {**_PLAYER_SELECTION.include, "roster_slots": slots}
    inputs = {
        **_get_player_tables(tables, season),
        ROSTER_SLOTS.name: _slots_with_team_names(tables),
    }
    return select_nested(
        inputs, replace(_PLAYER_SELECTION, where=where, include=include)
    )


def player_roster_pages(tables: Tables, page_size: int = 100) -> DataFrame:
    """Paginate the fantasy teams that roster each player, so no task builds an unbounded array."""
    slots = _slots_with_team_names(tables).select(
        "player_id", "team_id", "season_id", "team_name"
    )
    return _paginate(slots, "roster_slots", page_size)


def team_rosters(
    tables: Tables, season: int | None = None, where: str | None = None
) -> DataFrame:
    """Return each team with its record and nested slots, players and current batting stats."""
    batting = replace(_CURRENT_BATTING, columns=finite_columns("AVG", "HR", "RBI"))
    player = Selection(
        PLAYERS, ["name", "primary_position"], include={"batting": batting}
    )
    slots = Selection(
        ROSTER_SLOTS,
        ["player_id", "season_id", "lineup_slot"],
        order_by=["player_id", "season_id"],
        include={"player": player},
    )
    team_columns = ["team_id", "team_name", "wins", "losses", "ties"]
    teams = Selection(TEAMS, team_columns, where, include={"roster_slots": slots})
    return select_nested(filter_tables_by_season(tables, teams.tables(), season), teams)


def league_roster_pages(
    tables: Tables, teams_per_page: int = 50, slots_per_page: int = 40
) -> DataFrame:
    """Return each league's teams and their roster slots, paginated at both levels."""
    slots = Selection(
        ROSTER_SLOTS,
        ["player_id", "season_id", "lineup_slot"],
        order_by=["player_id", "season_id"],
        page_size=slots_per_page,
    )
    teams = Selection(
        TEAMS,
        ["team_id", "team_name"],
        include={"slots": slots},
        page_size=teams_per_page,
    )
    leagues = Selection(LEAGUES, ["league_id", "league_name"], include={"teams": teams})
    return select_nested(tables, leagues)


def league_overview(tables: Tables, where: str | None = None) -> DataFrame:
    """Return each league with its teams, scoring categories and matchup ids grouped by period."""
    category_order = ["stat_type", "sort_order", "stat_id"]
    include = {
        "teams": Selection(TEAMS, ["team_id", "team_name"]),
        "scoring_categories": Selection(
            SCORING_CATEGORIES,
            [*category_order, "stat_name", "is_reverse"],
            order_by=category_order,
        ),
    }
    leagues = Selection(
        LEAGUES, ["league_id", "season_id", "league_name"], where, include=include
    )
    schedules = (
        tables[MATCHUPS.name]
        .groupBy("league_id", "period_id")
        .agg(expr("sort_array(collect_list(matchup_id)) AS matchup_ids"))
        .groupBy("league_id")
        .agg(
            expr("sort_array(collect_list(struct(period_id, matchup_ids))) AS periods")
        )
    )
    overview = select_nested(tables, leagues).join(schedules, "league_id", "left")
    return overview.withColumn("periods", expr("coalesce(periods, array())"))


def league_overview_pages(tables: Tables, page_size: int = 100) -> DataFrame:
    """Paginate teams and matchups, the two `league_overview` arrays that grow with league size.

    The longer array determines the page count; the shorter one is empty on the remaining pages.
    """
    teams = tables[TEAMS.name].select("league_id", "team_id", "team_name")
    matchups = tables[MATCHUPS.name].select("league_id", "period_id", "matchup_id")
    return (
        _paginate(teams, "teams", page_size)
        .join(_paginate(matchups, "matchups", page_size), ["league_id", "page"], "full")
        .transform(
            lookup, tables[LEAGUES.name].select("league_id"), "league_id", "left_semi"
        )
        .withColumns(
            {name: expr(f"coalesce({name}, array())") for name in ("teams", "matchups")}
        )
    )


def team_matchup_tree(tables: Tables, where: str | None = None) -> DataFrame:
    """Return each team with its league and its matchups as team 1, team 2 and winner."""
    matchup_keys = ["period_id", "matchup_id"]

    def select_matchups(join_key: str, *extra_columns: str) -> Selection:
        return Selection(
            MATCHUPS,
            [*matchup_keys, *extra_columns],
            via=join_key,
            order_by=matchup_keys,
        )

    include = {
        "league": Selection(LEAGUES, ["league_id", "league_name"]),
        "as_team1": select_matchups(
            "team1_id", "team2_id AS opponent_id", "team1_score AS score"
        ),
        "as_team2": select_matchups(
            "team2_id", "team1_id AS opponent_id", "team2_score AS score"
        ),
        "as_winner": select_matchups("winner_id"),
    }
    result_columns = ["team1_id", "team1_score", "team2_id", "team2_score", "winner_id"]
    inputs = {
        TEAMS.name: tables[TEAMS.name],
        LEAGUES.name: tables[LEAGUES.name],
        MATCHUPS.name: materialize(
            tables[MATCHUPS.name].select(*matchup_keys, *result_columns)
        ),
    }
    return select_nested(
        inputs, Selection(TEAMS, ["team_id", "team_name"], where, include=include)
    )


def players_by_pro_team(
    tables: Tables, season: int | None = None, limit: int = 10
) -> DataFrame:
    """Return each pro team's first `limit` players by id, with batting stats and valuations."""
    columns = ["pro_team", "id_espn", "name", "primary_position"]
    players = top_n_per_group(tables[PLAYERS.name], ["pro_team"], ["id_espn"], limit)
    selection = replace(
        _PLAYER_SELECTION, columns=columns, where="pro_team IS NOT NULL"
    )
    return select_nested(
        {**_get_player_tables(tables, season), PLAYERS.name: players}, selection
    )


def top_hitters_nested(
    tables: Tables, season: int | None = None, hr_threshold: float = 30, limit: int = 10
) -> DataFrame:
    """Return the top hitters with current HR over the threshold, ranked by max HR in any period."""
    max_hr_sql = f"max({finite_or_null('HR')})"
    hr_aggregates = Selection(
        BATTING,
        [
            f"{max_hr_sql} AS max_hr",
            f"{max_hr_sql} FILTER (WHERE {_IS_CURRENT}) AS now",
        ],
    )
    selection = replace(
        _PLAYER_SELECTION,
        columns=[*_PLAYER_SELECTION.columns, "max_hr"],
        aggregates=[hr_aggregates],
        where=f"now > {hr_threshold}",
        order_by=["max_hr"],
        descending=["max_hr"],
        limit=limit,
    )
    hitters = select_nested(_get_player_tables(tables, season), selection)
    return top_n_rows(hitters, [desc("max_hr"), "id_espn"], limit).select(
        "place", *hitters.columns
    )


def _get_player_tables(tables: Tables, season: int | None) -> dict[str, DataFrame]:
    return filter_tables_by_season(tables, _PLAYER_SELECTION.tables(), season)


def _paginate(df: DataFrame, name: str, page_size: int) -> DataFrame:
    """Group by the first column and collect the rest into sorted pages of up to `page_size`."""
    parent_key, *value_columns = df.columns
    page_sql = sorted_list_sql(f"struct({', '.join(value_columns)})", ["position"])
    return (
        with_group_row_number(df, [parent_key], value_columns, "position")
        .groupBy(parent_key, expr(f"(position - 1) div {page_size} + 1 AS page"))
        .agg(expr(f"{page_sql} AS {name}"))
    )


def _slots_with_team_names(tables: Tables) -> DataFrame:
    team_names = tables[TEAMS.name].select("team_id", "team_name")
    return lookup(tables[ROSTER_SLOTS.name], team_names, "team_id", "left")
