"""Health checks for stored datasets: row counts, a smoke check and the standard count rules."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fieldhouse.functions.numbers import finite_or_null
from fieldhouse.functions.sql import array_of, literal, literals, struct_of
from fieldhouse.model import tables as model
from fieldhouse.model.spec import Table
from fieldhouse.model.vocabulary import SCENARIOS
from fieldhouse.operators.frames import create_literal_df, count_table_rows, union_all
from fieldhouse.operators.joins import lookup
from fieldhouse.session import materialize
from fieldhouse.sources.copies import Tables, list_dataset_tables, open_dataset

log = logging.getLogger(__name__)

TOTAL = "(total)"
_ROW_COUNTS_DDL = "copy_name string, table_name string, row_count bigint"

# Category results and prices are optional for leagues, so those two tables may be empty.
EXPECTED_TABLES = tuple(
    table.name
    for table in model.DATA_TABLES
    if table not in (model.MATCHUP_CATEGORIES, model.POSITION_SUMMARY)
)


class CountRule(NamedTuple):
    """A rule requiring at least one row to match `condition` if `wanted`, and none otherwise."""

    name: str
    table: Table
    condition: str
    wanted: bool


STANDARD_RULES = (
    CountRule("blank_name", model.PLAYERS, "name IS NULL OR name = ''", wanted=False),
    CountRule("null_league", model.TEAMS, "league_id IS NULL", wanted=False),
    CountRule("null_player", model.BATTING, "player_id IS NULL", wanted=False),
    CountRule(
        "has_home_runs", model.BATTING, f"{finite_or_null('HR')} > 0", wanted=True
    ),
    CountRule(
        "has_strikeouts", model.PITCHING, f"{finite_or_null('K')} > 0", wanted=True
    ),
    CountRule(
        "has_eligible_slots", model.PLAYERS, "size(eligible_slots) > 0", wanted=True
    ),
    CountRule(
        "has_projections", model.PROJECTIONS, "projections IS NOT NULL", wanted=True
    ),
)


def quality_checks(
    tables: Tables, rules: Sequence[CountRule] = STANDARD_RULES
) -> DataFrame:
    """Return each rule's matching row count and pass/fail status, scanning each table once."""
    result_dfs = []
    sorted_rules = sorted(rules, key=lambda rule: rule.table.name)
    for table, table_rules in groupby(sorted_rules, key=lambda rule: rule.table):
        outcomes_expr = array_of(
            struct_of(
                {
                    "rule_name": literal(rule.name),
                    "table_name": literal(table.name),
                    "observed": f"count_if({rule.condition})",
                    "table_rows": "count(*)",
                    "ok": f"count_if({rule.condition}) {'>' if rule.wanted else '='} 0",
                }
            )
            for rule in table_rules
        )
        result_dfs.append(tables[table.name].selectExpr(f"{outcomes_expr} AS outcomes"))
    return union_all(result_dfs).selectExpr("inline(outcomes)")


def verify_copies(
    spark: SparkSession, locations: Mapping[str, str | None]
) -> DataFrame:
    """Return per-table row counts for each named dataset copy, and whether the copy has any rows.

    Copies without a location are skipped. Unreadable copies fail the check with a total of zero.
    """
    configured_locations = {
        name: location for name, location in locations.items() if location
    }
    counts = [
        create_literal_df(
            spark, [(name, TOTAL, 0) for name in configured_locations], _ROW_COUNTS_DDL
        )
    ]
    for name, location in configured_locations.items():
        try:
            dataset = open_dataset(spark, location)
            if tables := {
                table: dataset[table] for table in list_dataset_tables(dataset)
            }:
                row_counts_df = materialize(count_table_rows(tables))
                counts.append(
                    row_counts_df.selectExpr(f"{literal(name)} AS copy_name", "*")
                )
        except (Py4JJavaError, PySparkException) as error:
            log.error("Copy %s cannot be read: %s", name, type(error).__name__)
    counts = union_all(counts)
    totals_df = counts.groupBy("copy_name").agg(expr("sum(row_count) AS total"))
    return (
        counts.join(totals_df, "copy_name")
        .withColumn(
            "row_count", expr(f"IF(table_name = {literal(TOTAL)}, total, row_count)")
        )
        .selectExpr(
            *counts.columns, "row_count > 0 AS has_rows", "total > 0 AS copy_ok"
        )
    )


def smoke_check(spark: SparkSession, tables: Tables) -> DataFrame:
    """Check for missing or empty expected tables, missing scenarios and orphaned valuations."""
    existing_tables = [name for name in EXPECTED_TABLES if name in tables]
    baseline_rows = [
        *(
            ("table_exists", name, int(name in existing_tables))
            for name in EXPECTED_TABLES
        ),
        *(("has_rows", name, 0) for name in EXPECTED_TABLES),
        *(("scenario_present", scenario, 0) for scenario in SCENARIOS),
        ("no_orphans", model.VALUATIONS.name, 0),
    ]

    def to_observations(df: DataFrame, check_name: str, subject_expr: str) -> DataFrame:
        return df.selectExpr(
            f"'{check_name}' AS check_name",
            f"{subject_expr} AS subject",
            "1L AS observed",
        )

    observation_dfs = [
        create_literal_df(
            spark, baseline_rows, "check_name string, subject string, observed bigint"
        )
    ]
    observation_dfs += [
        to_observations(tables[name], "has_rows", literal(name))
        for name in existing_tables
    ]
    if model.VALUATIONS.name in existing_tables:
        valuations_df = orphans_df = tables[model.VALUATIONS.name]
        if model.PLAYERS.name in existing_tables:
            player_ids_df = tables[model.PLAYERS.name].selectExpr(
                "id_espn AS player_id"
            )
            orphans_df = lookup(valuations_df, player_ids_df, "player_id", "left_anti")
        known_scenarios_df = valuations_df.filter(
            f"valuation_type IN ({literals(SCENARIOS)})"
        )
        observation_dfs.append(
            to_observations(known_scenarios_df, "scenario_present", "valuation_type")
        )
        observation_dfs.append(
            to_observations(orphans_df, "no_orphans", literal(model.VALUATIONS.name))
        )
    return (
        union_all(observation_dfs)
        .groupBy("check_name", "subject")
        .agg(expr("sum(observed) AS observed"))
        .selectExpr(
            "*", "IF(check_name = 'no_orphans', observed = 0, observed > 0) AS ok"
        )
    )
