"""Fixtures for the Spark session and sample data.

The sample is a subdirectory of TEST_DATA_DIR with fuzzed rows added. TEST_SCALE selects the
subdirectory and TEST_SEED seeds the fuzzer.
"""

import os
import shutil
from pathlib import Path

import duckdb
import pytest

from fieldhouse.queries.inputs import load_full_snapshot
from fieldhouse.session import create_session
from fieldhouse.sources.warehouse import Warehouse
from tests.support.awkward import TABLE_NAMES, write_fuzzed_dataset
from tests.support.compare import local_path
from tests.support.plain_load import ReferenceLoad

# Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
SHORT_JOB_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC"
)


def get_sample_dir(scale=None):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / (
        scale or os.environ.get("TEST_SCALE", "sf0.01")
    )


def run_duckdb_sql(sql, input_dir):
    """Run DuckDB SQL over the Parquet tables in `input_dir` and return an Arrow table."""
    with duckdb.connect() as conn:
        for name in TABLE_NAMES:
            conn.read_parquet(f"{input_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = create_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": SHORT_JOB_JVM_OPTIONS,
            "spark.buffer.pageSize": "1m",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            # Use an unusual time zone to verify that results do not depend on it.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("data")
    write_fuzzed_dataset(
        get_sample_dir(), output_dir, int(os.environ.get("TEST_SEED", "1"))
    )
    return str(output_dir)


@pytest.fixture(scope="session")
def plain(data_dir):
    return ReferenceLoad(data_dir)


@pytest.fixture(scope="session")
def dataset(spark, data_dir):
    """Return a shared full load of the sample data. Tests must not modify it."""
    return load_full_snapshot(spark, data_dir)


@pytest.fixture
def dataset_copy(spark, dataset, tmp_path):
    """Return an isolated, per-test copy of the fully loaded warehouse."""
    shutil.copytree(local_path(dataset.warehouse.root.uri), tmp_path / "copy")
    return Warehouse(spark, str(tmp_path / "copy"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
