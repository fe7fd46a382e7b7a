"""Extract teams, lineup slots and player assignments from roster files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from fieldhouse.functions import json
from fieldhouse.functions.dates import try_iso_timestamp
from fieldhouse.functions.sql import literals, struct_of
from fieldhouse.model.tables import ASSIGNMENTS, ROSTER_SLOTS, TEAMS
from fieldhouse.model.vocabulary import POSITION_FIELDS
from fieldhouse.shredding.documents import (
    DELIVERY_COLUMNS,
    LINEAGE_COLUMNS,
    Section,
    Shredder,
    get_key_shapes,
    build_key_exprs,
)
from fieldhouse.sources.feeds import ROSTER_FEED

_ID_KEYS = ("team_id", "league_id", "season_id")
_PROFILE_KEYS = ("team_name", "team_abbrev", "team_logo", "primary_owner", "owners")
_RECORD_KEYS = ("wins", "losses", "ties", "games_back")
_TRANSACTION_KEYS = (
    "budget_spent",
    "budget_remaining",
    "acquisitions",
    "drops",
    "trades",
    "waiver_rank",
)

TEAM_IDS = Section(get_key_shapes(TEAMS, _ID_KEYS))
TEAM = Section(
    {
        **get_key_shapes(TEAMS, _PROFILE_KEYS),
        "record": {**get_key_shapes(TEAMS, _RECORD_KEYS), "percentage": "double"},
        "transactions": get_key_shapes(TEAMS, _TRANSACTION_KEYS),
    }
)
# Roster entry keys. The first six are stored; the rest duplicate the player's biography.
KNOWN_ENTRY_KEYS = frozenset(
    """player_id lineup_slot acquisition_type acquisition_date keeper_value
    eligible_date_by_position name first_name last_name pro_team primary_position
    eligible_positions injury_status active jersey""".split()
)
# Values extracted from each roster `entry`; `field` is the position it is listed under.
_SLOT_EXPRS = {
    "player_id": "try_cast(entry['player_id'] AS bigint)",
    "lineup_slot": "IF(map_contains_key(entry, 'lineup_slot'), entry['lineup_slot'], field)",
    "acquisition_type": "entry['acquisition_type']",
    "acquisition_date": "entry['acquisition_date']",
    "keeper_value": "try_cast(entry['keeper_value'] AS double)",
    "eligible_date_by_position": "entry['eligible_date_by_position']",
    "other_keys": f"""filter(
        map_keys(entry), key -> key NOT IN ({literals(sorted(KNOWN_ENTRY_KEYS))}))""",
}
# Non-empty entries from all position fields, in load order.
ENTRIES = Section(
    dict.fromkeys(POSITION_FIELDS, "string"),
    {
        "entries": f"""flatten(zip_with(
            array({literals(field.upper() for field in POSITION_FIELDS)}),
            {json.parse_object_lists([f"parsed.{field}" for field in POSITION_FIELDS])},
            (field, listed) -> transform(
                filter(listed, entry -> size(entry) > 0), entry -> {struct_of(_SLOT_EXPRS)})))"""
    },
)

KNOWN_KEYS = frozenset({*TEAM_IDS.keys, *TEAM.keys, *ENTRIES.keys})


def _extract_teams(documents: DataFrame, _season: int) -> DataFrame:
    return documents.selectExpr(
        *DELIVERY_COLUMNS,
        "0 AS place",
        *_ID_KEYS,
        *_PROFILE_KEYS,
        "record.percentage AS win_percentage",
        *build_key_exprs(TEAMS, _RECORD_KEYS, inside="record"),
        *build_key_exprs(TEAMS, _TRANSACTION_KEYS, inside="transactions"),
    )


def _select_from_entries(documents: DataFrame, *columns: str) -> DataFrame:
    entries_df = documents.selectExpr(
        *DELIVERY_COLUMNS, *_ID_KEYS, "posexplode(entries) AS (place, slot)"
    )
    return entries_df.selectExpr(
        *LINEAGE_COLUMNS, *_ID_KEYS, "slot.player_id", *columns
    )


def _extract_roster_slots(documents: DataFrame, _season: int) -> DataFrame:
    return _select_from_entries(
        documents,
        "slot.lineup_slot",
        "slot.acquisition_type",
        f"{try_iso_timestamp('slot.acquisition_date')} AS acquisition_date",
        "slot.keeper_value",
        "slot.eligible_date_by_position",
    )


def _extract_assignments(documents: DataFrame, _season: int) -> DataFrame:
    return _select_from_entries(documents, "slot.keeper_value AS draft_value")


def _extract_entry_ids(documents: DataFrame) -> DataFrame:
    return documents.selectExpr(
        "team_id", "league_id", "explode(entries.player_id) AS player_id"
    )


_entry_shredder = partial(Shredder, fan_out=20, references=_extract_entry_ids)
SHREDDERS = (
    Shredder(TEAMS, ROSTER_FEED, (TEAM_IDS, TEAM), _extract_teams),
    _entry_shredder(
        ROSTER_SLOTS, ROSTER_FEED, (TEAM_IDS, ENTRIES), _extract_roster_slots
    ),
    _entry_shredder(
        ASSIGNMENTS, ROSTER_FEED, (TEAM_IDS, ENTRIES), _extract_assignments
    ),
)
