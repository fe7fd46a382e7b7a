"""Test digest-based table comparison and replica repair. All data corruption is synthetic."""

import math
import random
import shutil

import pyarrow.parquet as pq
import pytest
from fieldhouse.model.tables import BATTING, TEAMS
from fieldhouse.plans import resync
from fieldhouse.sources.warehouse import Warehouse

LINE_COUNT = 70_000


def test_resync_inserts_and_deletes_any_number_of_duplicate_rows(spark, tmp_path):
    replica = Warehouse(spark, str(tmp_path))
    change_counts = []
    for row_count in (1, 20_001, 45_000, 3, 0):
        tables = {"marks": spark.range(row_count).selectExpr("'same' AS mark")}
        change_counts.append(
            resync.resync_replica(spark, tables, replica.root.uri, ["marks"]).first()[
                1:4
            ]
        )
        assert replica.snapshot()["marks"].count() == row_count
    assert change_counts == [
        (1, 0, 0),
        (20_000, 0, 0),
        (24_999, 0, 0),
        (0, 0, 44_997),
        (0, 0, 3),
    ]
