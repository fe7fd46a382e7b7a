"""The fourteen data tables and the manifest: columns, length limits, keys and delete rules."""

from __future__ import annotations

from fieldhouse.model.spec import Field, ForeignKey, OnDelete, Table
from fieldhouse.model.vocabulary import (
    BATTING_SPEC,
    PITCHING_SPEC,
    PRICE_CATEGORIES,
    PRICE_MEASURES,
    StatSpec,
)


def _string_field(
    name: str, max_length: int | None = None, *, required: bool = False
) -> Field:
    return Field(name, "string", required, max_length)


_PLAYER_ID = Field("player_id", "bigint", required=True)
_LEAGUE_ID = Field("league_id", "bigint", required=True)
_TEAM_ID = Field("team_id", "bigint", required=True)
_MATCHUP_ID = Field("matchup_id", "bigint", required=True)
_SEASON_ID = Field("season_id", "int", required=True)

PLAYERS = Table(
    "players",
    fields=(
        Field("id_espn", "bigint", required=True),
        _string_field("id_fangraphs", 20),
        Field("id_xmlbam", "bigint"),
        _string_field("name", 255, required=True),
        _string_field("first_name", 100),
        _string_field("last_name", 100),
        _string_field("name_ascii", 255),
        _string_field("slug", 255),
        _string_field("fangraphs_api_route", 500),
        _string_field("headshot", 500),
        _string_field("primary_position", 10),
        Field("eligible_slots", "array<string>"),
        _string_field("pro_team", 10),
        Field("weight", "decimal(5,1)"),
        _string_field("display_weight", 20),
        Field("height", "int"),
        _string_field("display_height", 10),
        _string_field("bats", 10),
        _string_field("throws", 10),
        Field("date_of_birth", "date"),
        Field("birth_place", "struct<city:string,country:string>"),
        Field("debut_year", "int"),
        _string_field("injury_status", 20),
        _string_field("status", 20),
        Field("injured", "boolean"),
        Field("active", "boolean"),
        Field("jersey", "int"),
    ),
    key=("id_espn",),
    also_unique="id_xmlbam",
    surrogate_id=False,
)


def _build_stat_table(name: str, spec: StatSpec) -> Table:
    stat_fields = (
        Field(stat, "int" if stat in spec.whole_numbers else "double")
        for stat in spec.stats
    )
    return Table(
        name,
        fields=(
            _PLAYER_ID,
            _SEASON_ID,
            _string_field("stat_period", 50, required=True),
            *stat_fields,
        ),
        key=("player_id", "season_id", "stat_period"),
        last_wins=True,
        foreign_keys=(ForeignKey("player_id", PLAYERS),),
    )


BATTING = _build_stat_table("player_stats_batting", BATTING_SPEC)
PITCHING = _build_stat_table("player_stats_pitching", PITCHING_SPEC)
STAT_SPECS = {BATTING: BATTING_SPEC, PITCHING: PITCHING_SPEC}

PROJECTIONS = Table(
    "player_projections",
    fields=(
        _PLAYER_ID,
        _SEASON_ID,
        _string_field("projection_source", 50, required=True),
        Field(
            "projection_period",
            "string",
            required=True,
            max_length=50,
            default="'preseason'",
        ),
        _string_field("player_type", 10, required=True),
        _string_field("projections", required=True),
    ),
    key=(
        "player_id",
        "season_id",
        "projection_source",
        "projection_period",
        "player_type",
    ),
    foreign_keys=(ForeignKey("player_id", PLAYERS),),
)

VALUATIONS = Table(
    "player_valuations",
    fields=(
        _PLAYER_ID,
        _SEASON_ID,
        _string_field("valuation_type", 20, required=True),
        _string_field("primary_position", 10, required=True),
        _string_field("tier", 20),
        Field("total_z", "double"),
        Field("total_dollars", "double"),
    ),
    key=("player_id", "season_id", "primary_position", "valuation_type"),
    foreign_keys=(ForeignKey("player_id", PLAYERS),),
)

# The parent's natural key is denormalised into this table so that most queries can avoid a join.
VALUATION_DETAILS = Table(
    "player_valuation_details",
    fields=(
        Field("valuation_id", "bigint", required=True),
        _PLAYER_ID,
        _SEASON_ID,
        _string_field("primary_position"),
        _string_field("valuation_type"),
        _string_field("stat_category", 20, required=True),
        Field("z_score", "double"),
        Field("dollar_value", "double"),
    ),
    key=("valuation_id", "stat_category"),
    foreign_keys=(ForeignKey("valuation_id", VALUATIONS),),
    audit_columns=(),
    found_by=("player_id",),
)

LEAGUES = Table(
    "leagues",
    fields=(
        _LEAGUE_ID,
        _SEASON_ID,
        _string_field("league_name", 100),
        Field("scoring_period_id", "int"),
        Field("num_teams", "int"),
        Field("acquisition_budget", "int"),
        Field("draft_auction_budget", "int"),
        _string_field("roster_settings"),
        Field("gsl_stat_id", "int"),
        Field("gsl_min", "double"),
        Field("gsl_max_per_scoring_period", "double"),
        Field("gsl_max_per_matchup", "double"),
    ),
    key=("league_id",),
    surrogate_id=False,
)

SCORING_CATEGORIES = Table(
    "league_scoring_categories",
    fields=(
        _LEAGUE_ID,
        _string_field("stat_type", 10, required=True),
        Field("stat_id", "int", required=True),
        _string_field("stat_name", 20, required=True),
        Field("is_reverse", "boolean", default="false"),
        Field("sort_order", "int"),
    ),
    key=("league_id", "stat_type", "stat_id"),
    foreign_keys=(ForeignKey("league_id", LEAGUES),),
    audit_columns=("created_at",),
)

TEAMS = Table(
    "teams",
    fields=(
        _TEAM_ID,
        _LEAGUE_ID,
        _SEASON_ID,
        _string_field("team_name", 255),
        _string_field("team_abbrev", 10),
        _string_field("team_logo", 500),
        _string_field("primary_owner", 100),
        Field("owners", "array<string>"),
        Field("wins", "int", default="0"),
        Field("losses", "int", default="0"),
        Field("ties", "int", default="0"),
        Field("win_percentage", "decimal(5,4)"),
        Field("games_back", "decimal(5,1)"),
        Field("budget_spent", "int", default="0"),
        Field("budget_remaining", "int"),
        Field("acquisitions", "int", default="0"),
        Field("drops", "int", default="0"),
        Field("trades", "int", default="0"),
        Field("waiver_rank", "int"),
    ),
    key=("team_id",),
    foreign_keys=(ForeignKey("league_id", LEAGUES),),
    surrogate_id=False,
)

ROSTER_SLOTS = Table(
    "roster_slots",
    fields=(
        _TEAM_ID,
        _LEAGUE_ID,
        _SEASON_ID,
        _PLAYER_ID,
        _string_field("lineup_slot", 20, required=True),
        _string_field("acquisition_type", 20),
        Field("acquisition_date", "timestamp_ntz"),
        Field("keeper_value", "int"),
        _string_field("eligible_date_by_position"),
    ),
    key=("team_id", "player_id", "season_id"),
    foreign_keys=(
        ForeignKey("league_id", LEAGUES),
        ForeignKey("player_id", PLAYERS),
        ForeignKey("team_id", TEAMS),
    ),
    found_by=("team_id", "player_id"),
)

ASSIGNMENTS = Table(
    "player_fantasy_assignments",
    fields=(
        _PLAYER_ID,
        _LEAGUE_ID,
        _TEAM_ID,
        _SEASON_ID,
        Field("draft_value", "double"),
        Field("draft_round", "int"),
        Field("draft_pick", "int"),
    ),
    key=("player_id", "league_id", "season_id"),
    foreign_keys=(
        ForeignKey("league_id", LEAGUES),
        ForeignKey("player_id", PLAYERS),
        ForeignKey("team_id", TEAMS, OnDelete.SET_NULL),
    ),
    found_by=("league_id", "player_id"),
)

MATCHUPS = Table(
    "matchups",
    fields=(
        _MATCHUP_ID,
        _LEAGUE_ID,
        _SEASON_ID,
        Field("period_id", "int", required=True),
        Field("is_playoff", "boolean", default="false"),
        Field("is_bye_week", "boolean", default="false"),
        Field("team1_id", "bigint"),
        _string_field("team1_score", 20),
        Field("team2_id", "bigint"),
        _string_field("team2_score", 20),
        Field("winner_id", "bigint"),
        Field("team1_gs_value", "double"),
        Field("team1_gs_limit_exceeded", "boolean"),
        Field("team1_gs_exceeded_on_scoring_period", "int"),
        Field("team2_gs_value", "double"),
        Field("team2_gs_limit_exceeded", "boolean"),
        Field("team2_gs_exceeded_on_scoring_period", "int"),
    ),
    key=("matchup_id",),
    foreign_keys=(
        ForeignKey("league_id", LEAGUES),
        ForeignKey("team1_id", TEAMS, OnDelete.BLOCK),
        ForeignKey("team2_id", TEAMS, OnDelete.BLOCK),
        ForeignKey("winner_id", TEAMS, OnDelete.BLOCK),
    ),
    surrogate_id=False,
    audit_columns=("created_at",),
)

MATCHUP_CATEGORIES = Table(
    "matchup_categories",
    fields=(
        _MATCHUP_ID,
        Field("team_id", "bigint"),
        _string_field("category", 20, required=True),
        Field("value", "double"),
        _string_field("result", 10),
    ),
    key=("matchup_id", "team_id", "category"),
    foreign_keys=(
        ForeignKey("team_id", TEAMS, OnDelete.BLOCK),
        ForeignKey("matchup_id", MATCHUPS),
    ),
    audit_columns=(),
)

POSITION_SUMMARY = Table(
    "position_summary",
    fields=(
        _LEAGUE_ID,
        _string_field("position", 8, required=True),
        _string_field("role", 10, required=True),
        _string_field("valuation_type", 20, required=True),
        Field("rostered_count", "int"),
        Field("replacement_tier_count", "int"),
        Field("total_budget", "double"),
        *(
            Field(f"{measure}_{category}", "double")
            for measure in PRICE_MEASURES
            for category in PRICE_CATEGORIES
        ),
    ),
    key=("league_id", "position", "valuation_type"),
)

# In dependency order: parent tables come before their children.
DATA_TABLES = (
    PLAYERS,
    BATTING,
    PITCHING,
    PROJECTIONS,
    VALUATIONS,
    VALUATION_DETAILS,
    LEAGUES,
    SCORING_CATEGORIES,
    TEAMS,
    ROSTER_SLOTS,
    ASSIGNMENTS,
    MATCHUPS,
    MATCHUP_CATEGORIES,
    POSITION_SUMMARY,
)
TABLES_BY_NAME = {table.name: table for table in DATA_TABLES}
# Tables whose season is supplied by the load job rather than by the source documents.
PLAYER_FACT_TABLES = (BATTING, PITCHING, PROJECTIONS, VALUATIONS, VALUATION_DETAILS)

# One entry per published table. `location` is the URI of its `object_key`.
MANIFEST = Table(
    "parquet_artifacts",
    fields=(
        _string_field("key_prefix"),
        _string_field("table_name", 64, required=True),
        _string_field("object_key", required=True),
        _string_field("bucket"),
        _string_field("endpoint"),
        _string_field("location", required=True),
        _string_field("sha256", required=True),
        _string_field("etag"),
        Field("size_bytes", "bigint", required=True),
        Field("row_count", "bigint"),
        Field("file_count", "bigint"),
        Field("uploaded_at", "timestamp_ntz", required=True),
    ),
    key=("table_name",),
    last_wins=True,
    surrogate_id=False,
    audit_columns=(),
)

# Operational metadata tables written by the jobs. They are not part of the dataset.
QUARANTINE = "quarantine"
LOAD_REPORT = "load_report"
MERGE_REPORT = "merge_report"
KEY_DRIFT = "key_drift"
MANIFEST_FILES = "parquet_artifact_files"
APPLIED_UPLOADS = "applied_uploads"
REFUSED_DELETES = "refused_deletes"
METADATA_TABLES = frozenset(
    {QUARANTINE, LOAD_REPORT, MERGE_REPORT, KEY_DRIFT, REFUSED_DELETES}
    | {MANIFEST_FILES, APPLIED_UPLOADS}
)
