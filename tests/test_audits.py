"""Test the audit queries against the pure-Python reference implementation."""

from collections import Counter

from fieldhouse.audits import health
from fieldhouse.model.tables import DATA_TABLES, KEY_DRIFT, STAT_SPECS
from fieldhouse.model.vocabulary import BATTING_SPEC, SCENARIOS
from fieldhouse.queries import auditing
from fieldhouse.queries.inputs import create_scratch_warehouse, read_stored_tables
from fieldhouse.shredding import leagues, rosters, schedules
from tests.support.compare import (
    assert_same_rows,
    finite_or_none,
    group_by,
    index_by,
    round_decimal,
)
from tests.support.plain_load import (
    JSON_FEEDS,
    extract_roster_entries,
    unpivot_matchups,
)


def test_known_key_counts_match_documentation():
    known_key_sets = (
        leagues.KNOWN_KEYS,
        schedules.KNOWN_MATCHUP_KEYS,
        rosters.KNOWN_KEYS,
        rosters.KNOWN_ENTRY_KEYS,
    )
    assert [len(keys) for keys in known_key_sets] == [10, 13, 21, 15]


def test_key_drift(spark, data_dir, plain, dataset):
    levels = {
        "league": ("league_feed", leagues.KNOWN_KEYS, lambda doc: [doc]),
        "matchup": (
            "schedule_feed",
            schedules.KNOWN_MATCHUP_KEYS,
            lambda doc: doc.get("matchups"),
        ),
        "team": ("roster_feed", rosters.KNOWN_KEYS, lambda doc: [doc]),
        "roster_player": (
            "roster_feed",
            rosters.KNOWN_ENTRY_KEYS,
            lambda doc: [entry for _, entry in extract_roster_entries(doc)],
        ),
    }
    findings = [
        {"file_name": delivery["file_name"], "level": level, "keys": unknown_keys}
        for level, (feed, known_keys, get_objects) in levels.items()
        for delivery, doc in plain.readable(feed)
        if (
            unknown_keys := {
                key for item in get_objects(doc) or [] for key in item or {}
            }
            - known_keys
        )
    ]
    expected = [
        rows[0]
        | {
            "unknown_keys": sorted(set().union(*(row["keys"] for row in rows))),
            "deliveries": len(rows),
        }
        for rows in group_by(findings, "file_name", "level").values()
    ]
    assert_same_rows(auditing.key_drift(spark, data_dir), expected)
    assert_same_rows(dataset[KEY_DRIFT], expected)


def test_stat_key_drift(spark, data_dir, plain):
    findings = []
    for table, spec in STAT_SPECS.items():
        known_keys = {
            *spec.stats,
            *(key for keys in spec.fallbacks.values() for key in keys),
        }
        findings += [
            row | {"table_name": table.name, "stat_key": key}
            for row in plain.offered(table.name)
            for key in set(row["keys"]) - known_keys
        ]
    expected = [
        rows[0]
        | {
            "blocks": len(rows),
            "players": len({row["player_id"] for row in rows} - {None}),
            "first_seen": min(row["fetched_at"] for row in rows),
        }
        for rows in group_by(findings, "table_name", "stat_period", "stat_key").values()
    ]
    assert_same_rows(auditing.stat_key_drift(spark, data_dir), expected)


def test_constraint_violations(spark, data_dir, plain):
    counts = Counter(
        (table.name, row["delivery_id"], *violation)
        for table in DATA_TABLES
        for row in plain.offered(table.name)
        for violation in row["flaws"]
    )
    counts.update(
        (feed, delivery["delivery_id"], "doc", "unreadable")
        for feed in JSON_FEEDS
        for delivery, doc in plain.deliveries(feed)
        if doc is None
    )
    report_df = auditing.constraint_violations(spark, data_dir)
    expected = [
        dict(zip(report_df.columns, (*key, n), strict=True))
        for key, n in counts.items()
    ]
    assert_same_rows(report_df, expected)
    assert len(group_by(expected, "rule_name")) == 6


def test_orphan_audit(spark, data_dir, plain):
    expected = []
    for table in DATA_TABLES:
        for fk in table.foreign_keys:
            parent_ids = {row[fk.parent.row_id] for row in plain.kept(fk.parent.name)}
            values = [row[fk.column] for row in plain.kept(table.name)]
            orphans = [
                value
                for value in values
                if value is not None and value not in parent_ids
            ]
            expected.append(
                {
                    "child_table": table.name,
                    "child_column": fk.column,
                    "parent_table": fk.parent.name,
                    "checked": len(values) - values.count(None),
                    "orphans": len(orphans),
                    "missing_parents": len(set(orphans)),
                }
            )
    assert len(expected) == 19
    assert_same_rows(auditing.orphan_audit(spark, data_dir), expected)


def test_quality_checks(spark, data_dir, plain):
    rules = {
        "blank_name": ("players", lambda row: not row["name"]),
        "null_league": ("teams", lambda row: row["league_id"] is None),
        "null_player": ("player_stats_batting", lambda row: row["player_id"] is None),
        "has_home_runs": (
            "player_stats_batting",
            lambda row: (finite_or_none(row["HR"]) or 0) > 0,
        ),
        "has_strikeouts": (
            "player_stats_pitching",
            lambda row: (finite_or_none(row["K"]) or 0) > 0,
        ),
        "has_eligible_slots": ("players", lambda row: bool(row["eligible_slots"])),
        "has_projections": (
            "player_projections",
            lambda row: row["projections"] is not None,
        ),
    }
    expected = []
    for rule, (table, predicate) in rules.items():
        observed = sum(map(predicate, plain.kept(table)))
        counts = {"observed": observed, "table_rows": len(plain.kept(table))}
        ok = (observed > 0) == rule.startswith("has")
        expected.append({"rule_name": rule, "table_name": table, **counts, "ok": ok})
    assert_same_rows(auditing.quality_checks(spark, data_dir), expected)


def test_scenario_coverage(spark, data_dir, plain):
    valuations = group_by(plain.kept("player_valuations"), "player_id")
    expected = []
    for player_id, player in plain.players.items():
        present = {row["valuation_type"] for row in valuations[player_id]}
        if missing := sorted(set(SCENARIOS) - present):
            coverage = {
                "missing_scenarios": missing,
                "other_scenarios": sorted(present - set(SCENARIOS)),
            }
            expected.append(
                {"player_id": player_id, "name": player["name"], **coverage}
            )
    assert_same_rows(auditing.scenario_coverage(spark, data_dir), expected)


def test_contested_players(spark, data_dir, plain):
    assignments = group_by(
        plain.good("player_fantasy_assignments"), "league_id", "season_id", "player_id"
    )
    expected = [
        rows[0]
        | {"teams": len(team_ids), "claims": len(rows)}
        | {"owner_team_id": team_ids[0], "runner_up_team_id": team_ids[1]}
        for rows in assignments.values()
        if len(team_ids := list(group_by(rows, "team_id"))) > 1
    ]
    assert_same_rows(auditing.contested_players(spark, data_dir), expected)


def test_batting_changes(spark, data_dir, plain):
    season_rows = [
        row for row in plain.file("stored_batting") if row["season_id"] == 2026
    ]
    existing = index_by(season_rows, "player_id", "stat_period")
    incoming = index_by(plain.kept("player_stats_batting"), "player_id", "stat_period")
    expected = []
    for key in existing | incoming:
        old, new = existing.get(key, {}), incoming.get(key, {})
        change_type = "changed" if old and new else "removed" if old else "added"
        stats = sorted(BATTING_SPEC.stats) if change_type == "changed" else []
        changed = [
            stat
            for stat in stats
            if round_decimal(old[stat]) != round_decimal(new[stat])
        ]
        if changed or change_type != "changed":
            home_runs = {
                "old_hr": round_decimal(old.get("HR")),
                "new_hr": round_decimal(new.get("HR")),
            }
            expected.append(
                (old or new)
                | home_runs
                | {"change_type": change_type, "changed_columns": changed}
            )
    assert_same_rows(auditing.batting_changes(spark, data_dir), expected)


def test_matchup_score_audit(spark, data_dir, plain):
    results = group_by(plain.kept("matchup_categories"), "matchup_id", "team_id")
    expected = []
    for side in unpivot_matchups(plain.kept("matchups")):
        outcomes = [
            row["result"] for row in results[side["matchup_id"], side["team_id"]]
        ]
        computed_record = [
            outcomes.count(outcome) for outcome in ("WIN", "LOSS", "TIE")
        ]
        if outcomes and not side["is_bye_week"] and side["record"] != computed_record:
            problem = "mismatch" if side["record"] else "bad_score"
            counts = dict(zip(("wins", "losses", "ties"), computed_record, strict=True))
            expected.append(side | counts | {"problem": problem})
    assert_same_rows(auditing.matchup_score_audit(spark, data_dir), expected)


def test_games_started_cap_report(spark, data_dir, plain):
    caps = {
        row["league_id"]: finite_or_none(row["gsl_max_per_matchup"])
        for row in plain.kept("leagues")
    }
    team_starts = [
        side | {"excess": side["gs_value"] - caps[side["league_id"]]}
        for side in unpivot_matchups(plain.kept("matchups"))
        if None not in (caps.get(side["league_id"]), finite_or_none(side["gs_value"]))
    ]
    expected = [
        rows[0]
        | {
            "matchups": len(rows),
            "over_cap": sum(row["excess"] > 0 for row in rows),
            "excess_starts": sum(max(row["excess"], 0.0) for row in rows),
            "flag_conflicts": sum(
                row["gs_limit_exceeded"] == (row["excess"] <= 0) for row in rows
            ),
        }
        for rows in group_by(team_starts, "league_id", "team_id").values()
    ]
    assert_same_rows(auditing.games_started_cap_report(spark, data_dir), expected)


def test_smoke_check_passes_on_a_full_load(spark, plain, dataset):
    scenario_counts = Counter(
        row["valuation_type"] for row in plain.stored["player_valuations"]
    )
    expected = {
        **{("table_exists", name): 1 for name in health.EXPECTED_TABLES},
        **{
            ("has_rows", name): len(plain.stored[name])
            for name in health.EXPECTED_TABLES
        },
        **{("scenario_present", name): scenario_counts[name] for name in SCENARIOS},
        ("no_orphans", "player_valuations"): 0,
    }
    checks = health.smoke_check(spark, dataset).collect()
    assert {(row.check_name, row.subject): row.observed for row in checks} == expected
    assert len(checks) == 30 and all(row.ok for row in checks)


def test_smoke_check_reports_each_failure(spark, dataset):
    tables = {name: dataset[name] for name in health.EXPECTED_TABLES if name != "teams"}
    tables["leagues"] = tables["leagues"].limit(0)
    tables["players"] = tables["players"].limit(1)
    tables["player_valuations"] = tables["player_valuations"].filter(
        "valuation_type <> 'ros'"
    )
    failed_checks = health.smoke_check(spark, tables).filter("NOT ok").collect()
    assert {(row.check_name, row.subject) for row in failed_checks} == {
        ("table_exists", "teams"),
        ("has_rows", "teams"),
        ("has_rows", "leagues"),
        ("scenario_present", "ros"),
        ("no_orphans", "player_valuations"),
    }


def test_verify_copies(spark, data_dir, plain, dataset, tmp_path):
    locations = {
        "primary": dataset.warehouse.root.uri,
        "replica": create_scratch_warehouse(
            spark, "replica", read_stored_tables(spark, data_dir)
        ).root.uri,
        "emptied": create_scratch_warehouse(
            spark, "empty", {"teams": dataset["teams"].limit(0)}
        ).root.uri,
        "missing": str(tmp_path / "nowhere"),
        "unreachable": "jdbc:nothing://nowhere",
        "not configured": None,
    }
    counts = {
        "primary": {name: len(rows) for name, rows in plain.stored.items()}
        | {"parquet_artifacts": 0},
        "replica": {
            "players": len(plain.file("stored_players")),
            "player_stats_batting": len(plain.file("stored_batting")),
        },
        "emptied": {"teams": 0},
        "missing": {},
        "unreachable": {},
    }
    expected = [
        {"copy_name": copy_name, "table_name": name, "row_count": row_count}
        | {"has_rows": row_count > 0, "copy_ok": any(table_counts.values())}
        for copy_name, table_counts in counts.items()
        for name, row_count in [
            *table_counts.items(),
            ("(total)", sum(table_counts.values())),
        ]
    ]
    assert_same_rows(health.verify_copies(spark, locations), expected)
