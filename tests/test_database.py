"""Test the JDBC source and sink against an embedded, in-process database."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from fieldhouse.model.spec import Table
from fieldhouse.model.tables import DATA_TABLES, PLAYERS, POSITION_SUMMARY, VALUATIONS
from fieldhouse.operators.export_types import serialize_nested_columns
from fieldhouse.operators.frames import create_literal_df
from fieldhouse.queries.inputs import get_database_url
from fieldhouse.sources.database import Database
from tests.support.build import table_rows

PLAYER = {
    "id_espn": 2**40,
    "name": "Åsa 😀 ",
    "slug": "",
    "eligible_slots": ["C", None],
    "birth_place": {"city": None, "country": "Ø"},
    "weight": Decimal("180.5"),
    "date_of_birth": date(1999, 6, 30),
    "injured": False,
    "created_at": datetime(2026, 3, 8, 2, 30, 0, 123456),
}


@pytest.fixture
def url(spark):
    return get_database_url(spark)


@pytest.fixture
def database(spark, url):
    return Database(spark, url, connections=4)


def test_insert_round_trips_values_and_skips_existing_keys(spark, database):
    players_df = table_rows(
        spark, PLAYERS, [PLAYER, {"id_espn": 1, "name": "😀" * 255}]
    )
    database.ensure_table(PLAYERS)
    assert database.insert_new("players", players_df.limit(0), PLAYERS.key) == 0
    assert database.insert_new("players", players_df, PLAYERS.key, batch_size=1) == 2
    assert (
        database.insert_new("players", players_df.fillna("changed"), PLAYERS.key) == 0
    )
    assert sorted(database["players"].collect()) == sorted(
        serialize_nested_columns(players_df).collect()
    )
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.execute(
            """INSERT INTO "players" ("id_espn", "name") VALUES (1, 'Again')"""
        )


@pytest.mark.parametrize(
    "values", ["NULL, NULL", f"'{'x' * 256}', NULL", f"'x', '{'x' * 11}'"]
)
def test_database_enforces_not_null_and_length_constraints(database, values):
    database.ensure_table(PLAYERS)
    insert_sql = 'INSERT INTO "players" ("id_espn", "name", "bats") VALUES'
    database.execute(f"{insert_sql} (1, 'x', '{'x' * 10}')")
    with pytest.raises(Py4JJavaError, match="NULL value|check constraint"):
        database.execute(f"{insert_sql} (2, {values})")


def test_column_of_unknown_type_is_not_truncated(spark, database, monkeypatch):
    database.create_from(
        "long", create_literal_df(spark, [("x" * 100_000,)], "text string")
    )
    monkeypatch.setattr(database, "_column_types", lambda name: {"text": "OTHER"})
    assert len(database["long"].first().text) == 100_000


def test_insert_recovers_from_key_conflict_after_partial_write(
    spark, database, monkeypatch
):
    def write_after_partial_attempt(*args, **kwargs):
        monkeypatch.undo()
        database.execute('INSERT INTO "numbers" VALUES (3)')
        database._write(*args, **kwargs)

    database.ensure_table(Table("numbers", fields=(), key=("id",), audit_columns=()))
    monkeypatch.setattr(database, "_write", write_after_partial_attempt)
    database.insert_new("numbers", spark.range(20), ["id"])
    assert sorted(row.id for row in database["numbers"].collect()) == list(range(20))


def test_partitioned_read_returns_each_row_once_without_skew(spark, database):
    ids = [*range(-100, 100), *range(2**62, 2**62 + 200), None, None]
    database.create_from(
        "ids", create_literal_df(spark, [(value,) for value in ids], "id bigint")
    )
    rows = database["ids"].selectExpr("id", "spark_partition_id() AS task").collect()
    assert sorted((row.id for row in rows), key=str) == sorted(ids, key=str)
    assert (
        max(sum(row.task == partition_id for row in rows) for partition_id in range(4))
        <= 102
    )
