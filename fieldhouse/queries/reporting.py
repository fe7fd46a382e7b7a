"""Report and forecast queries that read from a warehouse or directly from the feeds.

For a warehouse, `season` selects the season to report on and defaults to the latest. For feeds, it
specifies the season of the player feed. Reports with a `season_id` column cover all seasons.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fieldhouse.forecasts.dollars import estimate_dollars
from fieldhouse.forecasts.matchups import win_probabilities
from fieldhouse.forecasts.ratings import team_ratings
from fieldhouse.model.tables import (
    ASSIGNMENTS,
    BATTING,
    LEAGUES,
    MATCHUP_CATEGORIES,
    MATCHUPS,
    PITCHING,
    PLAYERS,
    POSITION_SUMMARY,
    PROJECTIONS,
    ROSTER_SLOTS,
    SCORING_CATEGORIES,
    TEAMS,
    VALUATION_DETAILS,
    VALUATIONS,
)
from fieldhouse.operators.nesting import Selection, select_nested
from fieldhouse.plans.derive import Derivation
from fieldhouse.queries.inputs import (
    SEASON,
    create_scratch_warehouse,
    read_tables,
    read_table_list_with_season,
    read_table_list,
    read_tables_with_season,
)
from fieldhouse.reports import (
    categories,
    leaders,
    nested,
    ownership,
    players,
    rosters,
    scoring,
    teams,
)
from fieldhouse.reports.common import filter_tables_by_season
from fieldhouse.sources.feeds import ROSTER_FEED, FeedFolder

Season = int | None

CURRENT_STATS_VIEW = "player_current_stats"
# By convention a player's age for a season is their age on June 30.
_AGE_REFERENCE_DATE = date(SEASON, 6, 30)
_PLAYER_TABLES = (PLAYERS, BATTING, VALUATIONS)
_PRICING_TABLES = (ASSIGNMENTS, VALUATION_DETAILS, POSITION_SUMMARY)
_SCORING_TABLES = (ASSIGNMENTS, SCORING_CATEGORIES, BATTING, PITCHING)


def top_hr_hitters(
    spark: SparkSession, data_dir: str, season: Season = None
) -> DataFrame:
    """Return the season's top five hitters by home runs."""
    inputs = read_table_list_with_season(spark, data_dir, season, PLAYERS, BATTING)
    return leaders.top_home_run_hitters(*inputs)


def top_strikeout_pitchers(
    spark: SparkSession, data_dir: str, season: Season = None
) -> DataFrame:
    """Return the season's top five pitchers by strikeouts."""
    inputs = read_table_list_with_season(spark, data_dir, season, PLAYERS, PITCHING)
    return leaders.top_strikeout_pitchers(*inputs)


def top_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five fantasy teams by win percentage."""
    return leaders.top_teams(*read_table_list(spark, data_dir, TEAMS))


def hitters_over_threshold(
    spark: SparkSession, data_dir: str, season: Season = None, limit: int | None = None
) -> DataFrame:
    """Return the hitters with more than 30 home runs in the season."""
    inputs = read_table_list_with_season(spark, data_dir, season, PLAYERS, BATTING)
    return leaders.hitters_over_threshold(*inputs, limit=limit)


def league_standings(
    spark: SparkSession, data_dir: str, league: int | None = None
) -> DataFrame:
    """Rank the teams in each league by win percentage."""
    return leaders.league_standings(*read_table_list(spark, data_dir, TEAMS), league)


def positional_rankings(
    spark: SparkSession, data_dir: str, season: Season = None
) -> DataFrame:
    """Rank players by dollar value within each season, scenario and position."""
    inputs = read_table_list(spark, data_dir, PLAYERS, VALUATIONS, season=season)
    return leaders.positional_rankings(*inputs)


def player_ages(
    spark: SparkSession, data_dir: str, on: date = _AGE_REFERENCE_DATE
) -> DataFrame:
    """Return each player's age in whole years."""
    return players.player_ages(*read_table_list(spark, data_dir, PLAYERS), on)


def player_current_stats(
    spark: SparkSession, data_dir: str, season: Season = None
) -> DataFrame:
    """Write and read back the view of players with current batting stats and all valuations."""
    view = players.player_current_stats(
        *read_table_list_with_season(spark, data_dir, season, *_PLAYER_TABLES)
    )
    return create_scratch_warehouse(
        spark, "views", {CURRENT_STATS_VIEW: view}
    ).snapshot()[CURRENT_STATS_VIEW]


def position_averages(
    spark: SparkSession, data_dir: str, season: Season = None
) -> DataFrame:
    """Average the main stats by position and period."""
    inputs = read_table_list_with_season(
        spark, data_dir, season, PLAYERS, BATTING, PITCHING
    )
    return players.position_averages(*inputs)


def projection_accuracy(
    spark: SparkSession, data_dir: str, season: Season = None
) -> DataFrame:
    """Compute error metrics for preseason and updated projections against actual season stats."""
    inputs = read_table_list_with_season(
        spark, data_dir, season, PROJECTIONS, BATTING, PITCHING
    )
    return players.projection_accuracy(*inputs)


def json_field_access(
    spark: SparkSession, data_dir: str, season: Season = None
) -> DataFrame:
    """Extract typed fields from the JSON columns of players and projections."""
    inputs = read_table_list_with_season(spark, data_dir, season, PLAYERS, PROJECTIONS)
    return players.json_fields(*inputs)


def player_profiles(
    spark: SparkSession, data_dir: str, season: Season = None
) -> DataFrame:
    """Return each player with batting stats, valuations and the teams that roster them."""
    inputs = read_tables_with_season(
        spark, data_dir, season, *_PLAYER_TABLES, ROSTER_SLOTS, TEAMS
    )
    return nested.player_profiles(*inputs)


def player_roster_pages(
    spark: SparkSession, data_dir: str, page_size: int = 100
) -> DataFrame:
    """Paginate the teams that roster each player."""
    return nested.player_roster_pages(
        read_tables(spark, data_dir, ROSTER_SLOTS, TEAMS), page_size
    )


def team_rosters(
    spark: SparkSession, data_dir: str, season: Season = None
) -> DataFrame:
    """Return each team with nested roster slots, players and batting stats."""
    inputs = read_tables_with_season(
        spark, data_dir, season, TEAMS, ROSTER_SLOTS, PLAYERS, BATTING
    )
    return nested.team_rosters(*inputs)


def league_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league with its teams, scoring categories and schedule."""
    inputs = read_tables(spark, data_dir, LEAGUES, TEAMS, SCORING_CATEGORIES, MATCHUPS)
    return nested.league_overview(inputs)


def league_overview_pages(
    spark: SparkSession, data_dir: str, page_size: int = 100
) -> DataFrame:
    """Paginate each league's teams and matchups."""
    inputs = read_tables(spark, data_dir, LEAGUES, TEAMS, MATCHUPS)
    return nested.league_overview_pages(inputs, page_size)


def league_roster_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's teams and their roster slots, paginated at both levels."""
    return nested.league_roster_pages(
        read_tables(spark, data_dir, LEAGUES, TEAMS, ROSTER_SLOTS)
    )


def team_matchup_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team with its league and its matchups grouped by role."""
    return nested.team_matchup_tree(
        read_tables(spark, data_dir, TEAMS, LEAGUES, MATCHUPS)
    )


def players_by_pro_team(
    spark: SparkSession, data_dir: str, season: Season = None
) -> DataFrame:
    """Return up to ten players per professional team, with batting stats and valuations."""
    inputs = read_tables_with_season(spark, data_dir, season, *_PLAYER_TABLES)
    return nested.players_by_pro_team(*inputs)


def top_hitters_nested(
    spark: SparkSession, data_dir: str, season: Season = None
) -> DataFrame:
    """Return the top ten hitters with over 30 home runs, including batting stats and valuations."""
    inputs = read_tables_with_season(spark, data_dir, season, *_PLAYER_TABLES)
    return nested.top_hitters_nested(*inputs)


def nested_relationship_query(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = nested.LEAGUE_HIGHLIGHTS,
    season: Season = None,
) -> DataFrame:
    """Run a nested selection, by default each league's top teams with their wins and sluggers."""
    tables, season = read_tables_with_season(
        spark, data_dir, season, *selection.tables()
    )
    return select_nested(
        filter_tables_by_season(tables, selection.tables(), season), selection
    )


def team_totals(spark: SparkSession, data_dir: str, season: Season = None) -> DataFrame:
    """Sum the counting stats of each team's roster."""
    inputs = read_table_list(
        spark, data_dir, ROSTER_SLOTS, BATTING, PITCHING, season=season
    )
    return teams.team_totals(*inputs)


def roster_value_at_league_prices(
    spark: SparkSession, data_dir: str, season: Season = None
) -> DataFrame:
    """Compute each team's roster value by category, using its own league's prices."""
    inputs = read_table_list_with_season(spark, data_dir, season, *_PRICING_TABLES)
    return teams.roster_value_at_league_prices(*inputs)


def standings_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's cumulative record and rank after each period."""
    return teams.standings_by_period(*read_table_list(spark, data_dir, MATCHUPS))


def roster_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return adds, drops and lineup moves. Requires the feed because the tables keep no history."""
    derivation = Derivation(FeedFolder(spark, data_dir), [ROSTER_SLOTS])
    derivation.materialize_documents(ROSTER_FEED)
    return rosters.roster_moves(derivation)


def fantasy_points(
    spark: SparkSession,
    data_dir: str,
    weights: Mapping[str, float] | None = None,
    season: Season = None,
) -> DataFrame:
    """Compute each owned player's points using the owning league's scoring categories."""
    inputs = read_table_list(spark, data_dir, *_SCORING_TABLES, season=season)
    return scoring.fantasy_points(*inputs, weights)


def stat_leaders(
    spark: SparkSession, data_dir: str, season: Season = None
) -> DataFrame:
    """Return the top five owned players per league and scoring category."""
    inputs = read_table_list_with_season(spark, data_dir, season, *_SCORING_TABLES)
    return scoring.stat_leaders(*inputs)


def player_ownership(
    spark: SparkSession, data_dir: str, season: Season = None
) -> DataFrame:
    """Return each player's ownership rate and draft price statistics."""
    inputs = read_table_list_with_season(spark, data_dir, season, PLAYERS, ASSIGNMENTS)
    return ownership.player_ownership(*inputs)


def best_free_agents(
    spark: SparkSession, data_dir: str, season: Season = None
) -> DataFrame:
    """Return the three most valuable unowned players per league and position."""
    inputs = read_table_list_with_season(
        spark, data_dir, season, LEAGUES, ASSIGNMENTS, PLAYERS, VALUATIONS
    )
    return ownership.best_free_agents(*inputs)


def approx_player_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of leagues and owners per player."""
    return ownership.player_reach(
        *read_table_list(spark, data_dir, ROSTER_SLOTS, TEAMS)
    )


def approx_category_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of the winning, losing and tying values per category."""
    return categories.category_percentiles(
        *read_table_list(spark, data_dir, MATCHUP_CATEGORIES)
    )


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's rating, adjusted for opponent strength."""
    return team_ratings(*read_table_list(spark, data_dir, MATCHUPS))


def learn_player_dollars(
    spark: SparkSession, data_dir: str, season: Season = None
) -> DataFrame:
    """Predict player dollar values from current stats."""
    inputs = read_table_list_with_season(
        spark, data_dir, season, BATTING, PITCHING, VALUATIONS
    )
    return estimate_dollars(*inputs)


def learn_matchup_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each game's win probability from both teams' earlier periods."""
    return win_probabilities(*read_table_list(spark, data_dir, MATCHUPS))
