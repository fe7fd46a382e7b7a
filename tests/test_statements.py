"""Test Spark queries against their equivalent DuckDB SQL on unmodified sample data."""

import pytest

from fieldhouse.queries import auditing, identities, loading, reporting
from fieldhouse.queries.statements import build_statement
from tests.support.compare import assert_same_rows
from tests.support.fixtures import run_duckdb_sql, get_sample_dir

QUERIES = {
    "players": loading.load_players,
    "player_types": loading.classify_player_type,
    "player_projections": loading.load_projections,
    "leagues": loading.load_leagues,
    "league_scoring_categories": loading.load_scoring_categories,
    "teams": loading.load_teams,
    "roster_slots": loading.load_roster_slots,
    "player_fantasy_assignments": loading.load_assignments,
    "matchups": loading.load_matchups,
    "matchup_categories": loading.load_matchup_categories,
    "refreshed_batting_history": loading.refresh_season_partition,
    "missing_scenarios": auditing.scenario_coverage,
    "contested_players": auditing.contested_players,
    "score_problems": auditing.matchup_score_audit,
    "starts_over_cap": auditing.games_started_cap_report,
    "identity_clusters": identities.player_identity_clusters,
    "top_home_run_hitters": reporting.top_hr_hitters,
    "top_strikeout_pitchers": reporting.top_strikeout_pitchers,
    "top_teams": reporting.top_teams,
    "hitters_over_threshold": reporting.hitters_over_threshold,
    "league_standings": reporting.league_standings,
    "positional_rankings": reporting.positional_rankings,
    "player_ages": reporting.player_ages,
    "player_current_stats": reporting.player_current_stats,
    "position_averages": reporting.position_averages,
    "team_totals": reporting.team_totals,
    "fantasy_points": reporting.fantasy_points,
    "stat_leaders": reporting.stat_leaders,
    "player_ownership": reporting.player_ownership,
    "standings_by_period": reporting.standings_by_period,
    "roster_moves": reporting.roster_moves,
}


@pytest.mark.parametrize("name", QUERIES)
def test_spark_query_matches_duckdb_sql(spark, name):
    expected = run_duckdb_sql(build_statement(name), get_sample_dir())
    result_df = QUERIES[name](spark, str(get_sample_dir()))
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected.to_pylist())
