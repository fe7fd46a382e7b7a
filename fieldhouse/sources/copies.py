"""Open a copy of the dataset stored in a database or warehouse."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from fieldhouse.model.tables import METADATA_TABLES, TABLES_BY_NAME
from fieldhouse.sources.database import Database
from fieldhouse.sources.warehouse import Warehouse

Tables = Mapping[str, DataFrame]


def is_jdbc_url(location: str) -> bool:
    """Return whether `location` is a JDBC URL rather than a warehouse path."""
    return location.startswith("jdbc:")


def open_dataset(spark: SparkSession, location: str) -> Tables:
    """Return the tables in a database or in a warehouse's latest snapshot."""
    if is_jdbc_url(location):
        return Database(spark, location)
    return Warehouse(spark, location).snapshot()


def list_dataset_tables(tables: Tables) -> list[str]:
    """List table names in dependency order (parents first), excluding metadata tables."""
    names = set(tables) - METADATA_TABLES
    return [name for name in TABLES_BY_NAME if name in names] + sorted(
        names - set(TABLES_BY_NAME)
    )
