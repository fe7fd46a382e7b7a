"""Pure-Python reference implementation of the load. Processes documents one by one in load order."""

import csv
import json
import re
from collections import defaultdict
from datetime import UTC, date, datetime
from functools import cache, cached_property

import pyarrow.parquet as pq

from fieldhouse.model import vocabulary
from fieldhouse.model.tables import DATA_TABLES, STAT_SPECS, TABLES_BY_NAME
from tests.support.compare import group_by, index_by, round_decimal

SEASON = 2026
JSON_FEEDS = ("player_feed", "league_feed", "roster_feed", "schedule_feed")
VALUATION_KEY = ("player_id", "season_id", "primary_position", "valuation_type")
PROBED_STAT_PATHS = (
    """espn.projections espn.current_season espn.previous_season espn.last_7_games
    espn.last_15_games espn.last_30_games fangraphs.projections fangraphs.projs_updated
    fangraphs.ros savant.all savant.vs_r savant.vs_l""".split()
)


def parse_json_object(text):
    try:
        value = json.loads(text or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def get_nested_value(value, *path):
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def classify_player(doc):
    declared_type = (doc.get("player_type") or "").lower().replace("hitter", "batter")
    candidates = (
        [(declared_type, "marker")] if declared_type in ("batter", "pitcher") else []
    )
    for path in PROBED_STAT_PATHS:
        block = get_nested_value(doc, "stats", *path.split("."))
        candidates += [
            (spec.player_type, path)
            for spec in STAT_SPECS.values()
            if isinstance(block, dict)
            and any(key in block for key in spec.telling_keys)
        ]
    return [*candidates, ("pitcher", "default")][0]


def extract_roster_entries(doc):
    positions = ((field, doc.get(field)) for field in vocabulary.POSITION_FIELDS)
    entry_lists = (
        (field, value if isinstance(value, list) else [value])
        for field, value in positions
    )
    return [
        (field, entry) for field, entries in entry_lists for entry in entries if entry
    ]


def parse_iso_timestamp(text):
    if not re.fullmatch(r"(\d{8}|\d{4}-\d\d-\d\d)([T ]\d.*)?", text or ""):
        return None
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def recency(row):
    return row["fetched_at"], row["delivery_id"]


def to_json_or_none(value):
    return None if value is None else json.dumps(value)


def unpivot_matchups(matchups):
    """Yield one row per team per matchup, with the parsed score in `record` (None if invalid)."""
    for matchup in matchups:
        for side in (1, 2):
            prefix = f"team{side}_"
            team = {
                key.removeprefix(prefix): matchup[key]
                for key in matchup
                if key.startswith(prefix)
            }
            match = re.fullmatch(
                r"(\d{1,3})-(\d{1,3})-(\d{1,3})", team["score"] or "", re.ASCII
            )
            record = list(map(int, match.groups())) if match else None
            if team["id"] is not None:
                yield matchup | team | {
                    "side": side,
                    "team_id": team["id"],
                    "record": record,
                }


def _prefix_keys(prefix, values):
    return {prefix + key: value for key, value in (values or {}).items()}


def _shred_player(doc):
    yield "players", doc
    player_key = {"player_id": doc.get("id_espn"), "season_id": SEASON}
    player_type, _ = classify_player(doc)
    [(table, spec)] = [
        item for item in STAT_SPECS.items() if item[1].player_type == player_type
    ]
    for path, period in vocabulary.STAT_PERIODS.items():
        if block := get_nested_value(doc, "stats", *path):
            non_null_stats = {
                key: value for key, value in block.items() if value is not None
            }
            stats = {
                stat: non_null_stats[key]
                for stat in spec.stats
                for key in reversed(spec.keys_of(stat))
                if key in non_null_stats
            }
            yield table.name, {
                **stats,
                **player_key,
                "stat_period": period,
                "keys": list(block),
            }
    for path, period in vocabulary.PROJECTION_PERIODS.items():
        if projections := get_nested_value(doc, "stats", *path):
            labels = {"projection_source": path[0], "projection_period": period}
            labels["player_type"] = player_type.replace("batter", "hitter")
            yield "player_projections", {
                **player_key,
                **labels,
                "projections": to_json_or_none(projections),
            }
    valuations = doc.get("valuations")
    for scenario, entry in valuations.items() if isinstance(valuations, dict) else ():
        if entry:
            valuation = {**entry, **player_key, "valuation_type": scenario}
            yield "player_valuations", valuation
            for category, z_score in (entry.get("z_scores") or {}).items():
                detail = {
                    "z_score": z_score,
                    "dollar_value": get_nested_value(entry, "dollar_values", category),
                }
                yield "player_valuation_details", {
                    **valuation,
                    **detail,
                    "stat_category": category,
                }


def _shred_league(doc):
    limits = _prefix_keys("gsl_", doc.get("games_started_limits"))
    yield "leagues", {
        **doc,
        **limits,
        "roster_settings": to_json_or_none(doc.get("roster_settings")),
    }
    for stat_type, categories in (doc.get("scoring_categories") or {}).items():
        for index, category in enumerate(categories or []):
            row = {
                "is_reverse": False,
                **(category or {}),
                "stat_name": get_nested_value(category, "name"),
            }
            row |= {
                "league_id": doc.get("league_id"),
                "stat_type": stat_type,
                "sort_order": index,
            }
            yield "league_scoring_categories", row


def _shred_roster(doc):
    defaults = dict.fromkeys(
        "wins losses ties budget_spent acquisitions drops trades".split(), 0
    )
    team = {
        **doc,
        **defaults,
        **(doc.get("record") or {}),
        **(doc.get("transactions") or {}),
    }
    yield "teams", {
        **team,
        "win_percentage": get_nested_value(doc, "record", "percentage"),
    }
    ids = {key: doc.get(key) for key in ("team_id", "league_id", "season_id")}
    for field, entry in extract_roster_entries(doc):
        slot = {"lineup_slot": field.upper(), **entry, **ids}
        slot["acquisition_date"] = parse_iso_timestamp(entry.get("acquisition_date"))
        slot["eligible_date_by_position"] = to_json_or_none(
            entry.get("eligible_date_by_position")
        )
        yield "roster_slots", slot
        yield "player_fantasy_assignments", {
            **slot,
            "draft_value": entry.get("keeper_value"),
        }


def _shred_schedule(doc):
    for matchup in doc.get("matchups") or []:
        row = {"is_playoff": False, "is_bye_week": False, **(matchup or {})}
        row |= {"league_id": doc.get("league_id"), "season_id": doc.get("season_id")}
        results = []
        for side in ("team1", "team2"):
            row |= _prefix_keys(f"{side}_gs_", row.get(f"{side}_games_started"))
            results += [
                (side, result or {}) for result in row.get(f"{side}_categories") or []
            ]
        yield "matchups", row
        bye_results = [("team1", {"category": "BYE", "result": "BYE"})]
        for side, result in bye_results if row["is_bye_week"] else results:
            ids = {
                "matchup_id": row.get("matchup_id"),
                "team_id": row.get(f"{side}_id"),
            }
            yield "matchup_categories", {**result, **ids}


def _shred_pricing(delivery):
    scenario = delivery["file_name"].rpartition("/")[0]
    if scenario in vocabulary.SCENARIOS and delivery["csv_text"]:
        header, *lines = csv.reader(re.split(r"\r?\n", delivery["csv_text"]))
        for line in filter(None, lines):
            cells = {
                name: cell or None for name, cell in zip(header, line, strict=False)
            }
            ids = {"league_id": delivery["feed_league_id"], "valuation_type": scenario}
            yield "position_summary", cells | ids


def _cast_and_validate(field, value):
    """Return the value cast to the field's type and the name of the violated rule, if any."""
    if value is None:
        return None, "missing" if field.required else None
    if field.max_length and len(value) > field.max_length:
        return None, "too_long"
    if field.type == "date":
        try:
            parsed_date = date.fromisoformat(value)
        except ValueError:
            return None, "bad_date"
        return (
            (parsed_date, None)
            if parsed_date.isoformat() == value
            else (None, "bad_date")
        )
    if isinstance(value, str) and field.type in ("int", "double"):
        try:
            value = int(value) if field.type == "int" else float(value)
        except ValueError:
            return None, "bad_number"
    if field.type == "double":
        return float(value), None
    if field.type == "int":
        rounded = round_decimal(value, 0)
        in_range = rounded is not None and -(2**31) <= rounded < 2**31
        return (int(rounded), None) if in_range else (None, "out_of_range")
    if field.type.startswith("decimal"):
        precision, scale = map(int, re.findall(r"\d+", field.type))
        value = round_decimal(value, scale, precision)
        return value, "out_of_range" if value is None else None
    if field.name == "birth_place":
        return {"city": value.get("city"), "country": value.get("country")}, None
    return value, None


def simulate_inserts(table, rows, existing_rows=()):
    """Return the table's contents after inserting `rows` in order and enforcing its unique keys."""
    unique_keys = [table.key, *([(table.also_unique,)] if table.also_unique else [])]
    seen_keys, deduped_rows = set(), []
    for row in [*existing_rows, *(reversed(rows) if table.last_wins else rows)]:
        row_keys = [(key, *(row[name] for name in key)) for key in unique_keys]
        row_keys = [row_key for row_key in row_keys if None not in row_key]
        if seen_keys.isdisjoint(row_keys):
            seen_keys.update(row_keys)
            deduped_rows.append(row)
    return deduped_rows[::-1] if table.last_wins else deduped_rows


class ReferenceLoad:
    """Expected tables for a data directory at each load stage, as lists of dicts in load order."""

    def __init__(self, data_dir):
        self.file = cache(
            lambda name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        )
        self.deliveries = cache(self._deliveries)
        self.kept = cache(
            lambda name: simulate_inserts(TABLES_BY_NAME[name], self.good(name))
        )

    def readable(self, feed):
        return [
            (delivery, doc)
            for delivery, doc in self.deliveries(feed)
            if doc is not None
        ]

    def offered(self, name):
        if name != "player_valuation_details":
            return self._shredded[name]
        parents = index_by(self.kept("player_valuations"), *VALUATION_KEY)
        return [
            row | {"valuation_id": parents[key]["id"]}
            for row in self._shredded[name]
            if (key := tuple(row[column] for column in VALUATION_KEY)) in parents
        ]

    def good(self, name):
        return [row for row in self.offered(name) if not row["flaws"]]

    def current(self, name):
        """Return the current-season stat rows, keyed by player ID."""
        current_stats = [
            row for row in self.kept(name) if row["stat_period"] == "espn_current"
        ]
        return index_by(current_stats, "player_id")

    def report(self):
        """Yield each table's input row count and its breakdown by outcome for a full load."""
        for name, stored_rows in self.stored.items():
            input_count, valid_count, deduped_count = (
                len(stage(name)) for stage in (self.offered, self.good, self.kept)
            )
            yield {
                "table_name": name,
                "offered": input_count,
                "bad": input_count - valid_count,
                "superseded": valid_count - deduped_count,
                "orphaned": deduped_count - len(stored_rows),
                "stored": len(stored_rows),
            }

    def roster_histories(self):
        """Return snapshots per team and season, oldest first, with `slots` keyed by player ID."""
        slots = group_by(self.good("roster_slots"), "delivery_id")
        snapshots = [
            {**doc, **delivery}
            | {
                "slots": {
                    row["player_id"]: row
                    for row in slots[delivery["delivery_id"]][::-1]
                }
            }
            for delivery, doc in self.readable("roster_feed")
            if None not in map(doc.get, ("team_id", "league_id", "season_id"))
        ]
        return group_by(sorted(snapshots, key=recency), "team_id", "season_id").values()

    @cached_property
    def players(self):
        return index_by(self.kept("players"), "id_espn")

    @cached_property
    def stored(self):
        """Table contents after a full load, with orphaned rows removed."""
        tables = {}
        for table in DATA_TABLES:
            rows = self.kept(table.name)
            for fk in table.foreign_keys:
                parent_ids = {
                    None,
                    *(row[fk.parent.row_id] for row in tables[fk.parent.name]),
                }
                rows = [row for row in rows if row[fk.column] in parent_ids]
            tables[table.name] = rows
        return tables

    def _deliveries(self, feed):
        rows = sorted(
            self.file(feed), key=lambda row: (row.get("file_name"), row["delivery_id"])
        )
        return [(row, parse_json_object(row.get("doc"))) for row in rows]

    @cached_property
    def _shredded(self):
        shredders = (_shred_player, _shred_league, _shred_roster, _shred_schedule)
        shredded = [
            (delivery, shred(doc))
            for feed, shred in zip(JSON_FEEDS, shredders, strict=True)
            for delivery, doc in self.readable(feed)
        ]
        shredded += [
            (row, _shred_pricing(row)) for row, _ in self.deliveries("pricing_feed")
        ]
        tables = defaultdict(list)
        for delivery, rows in shredded:
            for name, raw_row in rows:
                row = {
                    "id": len(tables[name]),
                    "flaws": [],
                    "keys": raw_row.get("keys"),
                }
                row |= {key: delivery[key] for key in ("delivery_id", "fetched_at")}
                for field in TABLES_BY_NAME[name].fields:
                    row[field.name], violation = _cast_and_validate(
                        field, raw_row.get(field.name)
                    )
                    if violation and field.name != "valuation_id":
                        row["flaws"].append((field.name, violation))
                tables[name].append(row)
        return tables
